WITH conformed AS (
  SELECT file_name, row_no, extracted_at, received_at, customerid AS customer_id, gender, CAST(CASE WHEN lower(senior_citizen) = 'yes' THEN 1 ELSE coalesce(TRY_CAST(trunc(CASE WHEN coalesce(regexp_full_match(trim(senior_citizen), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(trim(senior_citizen) AS DOUBLE) END) AS INTEGER), 0) END AS INTEGER) AS senior_citizen,
         partner, dependents, TRY_CAST(trunc(CASE WHEN coalesce(regexp_full_match(trim(tenure_months), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(trim(tenure_months) AS DOUBLE) END) AS INTEGER) AS tenure, phone_service, multiple_lines, internet_service,
         online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies,
         contract, paperless_billing, payment_method, CASE WHEN coalesce(regexp_full_match(trim(monthly_charges), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(trim(monthly_charges) AS DOUBLE) END AS monthly_charges,
         coalesce(CASE WHEN coalesce(regexp_full_match(trim(total_charges), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(trim(total_charges) AS DOUBLE) END, 0.0) AS total_charges, churn_label AS churn
  FROM subscriber_extract
  WHERE (CASE WHEN customerid IS NULL OR trim(customerid) = '' THEN 'missing_key' WHEN NOT coalesce(regexp_full_match(trim(tenure_months), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN 'bad_tenure' WHEN NOT coalesce(regexp_full_match(trim(monthly_charges), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN 'bad_monthly_charges' END) IS NULL
),
newest AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC NULLS LAST, received_at DESC NULLS LAST, file_name DESC NULLS LAST, row_no DESC NULLS LAST, gender DESC NULLS LAST, senior_citizen DESC NULLS LAST, partner DESC NULLS LAST, dependents DESC NULLS LAST, tenure DESC NULLS LAST, contract DESC NULLS LAST, paperless_billing DESC NULLS LAST, payment_method DESC NULLS LAST, phone_service DESC NULLS LAST, multiple_lines DESC NULLS LAST, internet_service DESC NULLS LAST, online_security DESC NULLS LAST, online_backup DESC NULLS LAST, device_protection DESC NULLS LAST, tech_support DESC NULLS LAST, streaming_tv DESC NULLS LAST, streaming_movies DESC NULLS LAST, monthly_charges DESC NULLS LAST, total_charges DESC NULLS LAST, churn DESC NULLS LAST) AS rn
  FROM conformed
)
SELECT s.id, s.customer_id,
       CASE WHEN e.extracted_at > coalesce(s.created_at, TIMESTAMP '0001-01-01 00:00:00') THEN e.gender ELSE s.gender END AS gender,
       CASE WHEN e.extracted_at > coalesce(s.created_at, TIMESTAMP '0001-01-01 00:00:00') THEN e.senior_citizen ELSE s.senior_citizen END AS senior_citizen,
       CASE WHEN e.extracted_at > coalesce(s.created_at, TIMESTAMP '0001-01-01 00:00:00') THEN e.partner ELSE s.partner END AS partner,
       CASE WHEN e.extracted_at > coalesce(s.created_at, TIMESTAMP '0001-01-01 00:00:00') THEN e.dependents ELSE s.dependents END AS dependents,
       CASE WHEN e.extracted_at > coalesce(s.created_at, TIMESTAMP '0001-01-01 00:00:00') THEN e.tenure ELSE s.tenure END AS tenure,
       CASE WHEN e.extracted_at > coalesce(s.created_at, TIMESTAMP '0001-01-01 00:00:00') THEN e.contract ELSE s.contract END AS contract,
       CASE WHEN e.extracted_at > coalesce(s.created_at, TIMESTAMP '0001-01-01 00:00:00') THEN e.paperless_billing ELSE s.paperless_billing END AS paperless_billing,
       CASE WHEN e.extracted_at > coalesce(s.created_at, TIMESTAMP '0001-01-01 00:00:00') THEN e.payment_method ELSE s.payment_method END AS payment_method,
       CASE WHEN e.extracted_at > coalesce(s.created_at, TIMESTAMP '0001-01-01 00:00:00') THEN e.phone_service ELSE s.phone_service END AS phone_service,
       CASE WHEN e.extracted_at > coalesce(s.created_at, TIMESTAMP '0001-01-01 00:00:00') THEN e.multiple_lines ELSE s.multiple_lines END AS multiple_lines,
       CASE WHEN e.extracted_at > coalesce(s.created_at, TIMESTAMP '0001-01-01 00:00:00') THEN e.internet_service ELSE s.internet_service END AS internet_service,
       CASE WHEN e.extracted_at > coalesce(s.created_at, TIMESTAMP '0001-01-01 00:00:00') THEN e.online_security ELSE s.online_security END AS online_security,
       CASE WHEN e.extracted_at > coalesce(s.created_at, TIMESTAMP '0001-01-01 00:00:00') THEN e.online_backup ELSE s.online_backup END AS online_backup,
       CASE WHEN e.extracted_at > coalesce(s.created_at, TIMESTAMP '0001-01-01 00:00:00') THEN e.device_protection ELSE s.device_protection END AS device_protection,
       CASE WHEN e.extracted_at > coalesce(s.created_at, TIMESTAMP '0001-01-01 00:00:00') THEN e.tech_support ELSE s.tech_support END AS tech_support,
       CASE WHEN e.extracted_at > coalesce(s.created_at, TIMESTAMP '0001-01-01 00:00:00') THEN e.streaming_tv ELSE s.streaming_tv END AS streaming_tv,
       CASE WHEN e.extracted_at > coalesce(s.created_at, TIMESTAMP '0001-01-01 00:00:00') THEN e.streaming_movies ELSE s.streaming_movies END AS streaming_movies,
       CASE WHEN e.extracted_at > coalesce(s.created_at, TIMESTAMP '0001-01-01 00:00:00') THEN e.monthly_charges ELSE s.monthly_charges END AS monthly_charges,
       CASE WHEN e.extracted_at > coalesce(s.created_at, TIMESTAMP '0001-01-01 00:00:00') THEN e.total_charges ELSE s.total_charges END AS total_charges,
       CASE WHEN e.extracted_at > coalesce(s.created_at, TIMESTAMP '0001-01-01 00:00:00') THEN e.churn ELSE s.churn END AS churn,
       s.predicted_churn, s.predicted_clv, s.segment, s.created_at
FROM subscribers s LEFT JOIN newest e ON e.customer_id = s.customer_id AND e.rn = 1
