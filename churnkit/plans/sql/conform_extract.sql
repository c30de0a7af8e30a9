WITH conformed AS (
  SELECT file_name, row_no, extracted_at, received_at, customerid AS customer_id, gender, CAST(CASE WHEN lower(senior_citizen) = 'yes' THEN 1 ELSE coalesce(TRY_CAST(trunc(CASE WHEN coalesce(regexp_full_match(trim(senior_citizen), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(trim(senior_citizen) AS DOUBLE) END) AS INTEGER), 0) END AS INTEGER) AS senior_citizen,
         partner, dependents, TRY_CAST(trunc(CASE WHEN coalesce(regexp_full_match(trim(tenure_months), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(trim(tenure_months) AS DOUBLE) END) AS INTEGER) AS tenure, phone_service, multiple_lines, internet_service,
         online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies,
         contract, paperless_billing, payment_method, CASE WHEN coalesce(regexp_full_match(trim(monthly_charges), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(trim(monthly_charges) AS DOUBLE) END AS monthly_charges,
         coalesce(CASE WHEN coalesce(regexp_full_match(trim(total_charges), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(trim(total_charges) AS DOUBLE) END, 0.0) AS total_charges, churn_label AS churn
  FROM subscriber_extract
  WHERE (CASE WHEN customerid IS NULL OR trim(customerid) = '' THEN 'missing_key' WHEN NOT coalesce(regexp_full_match(trim(tenure_months), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN 'bad_tenure' WHEN NOT coalesce(regexp_full_match(trim(monthly_charges), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN 'bad_monthly_charges' END) IS NULL
)
SELECT file_name, row_no, received_at, customer_id, gender, senior_citizen, partner, dependents, tenure, phone_service,
       multiple_lines, internet_service, online_security, online_backup, device_protection, tech_support, streaming_tv,
       streaming_movies, contract, paperless_billing, payment_method, monthly_charges, total_charges, churn
FROM conformed
