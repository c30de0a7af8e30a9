WITH conformed AS (
  SELECT file_name, row_no, extracted_at, received_at, customerid AS customer_id, gender, CAST(CASE WHEN lower(senior_citizen) = 'yes' THEN 1 ELSE coalesce(TRY_CAST(trunc(CASE WHEN coalesce(regexp_full_match(trim(senior_citizen), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(trim(senior_citizen) AS DOUBLE) END) AS INTEGER), 0) END AS INTEGER) AS senior_citizen,
         partner, dependents, TRY_CAST(trunc(CASE WHEN coalesce(regexp_full_match(trim(tenure_months), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(trim(tenure_months) AS DOUBLE) END) AS INTEGER) AS tenure, phone_service, multiple_lines, internet_service,
         online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies,
         contract, paperless_billing, payment_method, CASE WHEN coalesce(regexp_full_match(trim(monthly_charges), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(trim(monthly_charges) AS DOUBLE) END AS monthly_charges,
         coalesce(CASE WHEN coalesce(regexp_full_match(trim(total_charges), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(trim(total_charges) AS DOUBLE) END, 0.0) AS total_charges, churn_label AS churn
  FROM subscriber_extract
  WHERE (CASE WHEN customerid IS NULL OR trim(customerid) = '' THEN 'missing_key' WHEN NOT coalesce(regexp_full_match(trim(tenure_months), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN 'bad_tenure' WHEN NOT coalesce(regexp_full_match(trim(monthly_charges), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN 'bad_monthly_charges' END) IS NULL
),
counted AS (
  SELECT * FROM conformed
  QUALIFY row_number() OVER (PARTITION BY customer_id, extracted_at ORDER BY received_at DESC, file_name DESC, row_no DESC,
    gender DESC NULLS LAST, senior_citizen DESC NULLS LAST, partner DESC NULLS LAST, dependents DESC NULLS LAST, tenure DESC NULLS LAST, contract DESC NULLS LAST, paperless_billing DESC NULLS LAST, payment_method DESC NULLS LAST, phone_service DESC NULLS LAST, multiple_lines DESC NULLS LAST, internet_service DESC NULLS LAST, online_security DESC NULLS LAST, online_backup DESC NULLS LAST, device_protection DESC NULLS LAST, tech_support DESC NULLS LAST, streaming_tv DESC NULLS LAST, streaming_movies DESC NULLS LAST, monthly_charges DESC NULLS LAST, total_charges DESC NULLS LAST, churn DESC NULLS LAST) = 1
),
compared AS (
  SELECT *, row(gender, senior_citizen, partner, dependents, tenure, contract, paperless_billing, payment_method, phone_service, multiple_lines, internet_service, online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies, monthly_charges, total_charges, churn) AS now, lag(row(gender, senior_citizen, partner, dependents, tenure, contract, paperless_billing, payment_method, phone_service, multiple_lines, internet_service, online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies, monthly_charges, total_charges, churn)) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS before,
         row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at) AS n
  FROM counted
),
changes AS (SELECT * FROM compared WHERE n = 1 OR now IS DISTINCT FROM before)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, extracted_at AS valid_from, lead(extracted_at) OVER w AS valid_to,
       gender, senior_citizen, partner, dependents, tenure, contract, paperless_billing, payment_method, phone_service, multiple_lines, internet_service, online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies, monthly_charges, total_charges, churn
FROM changes WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)
