WITH conformed AS (
  SELECT file_name, row_no, extracted_at, received_at, customerid AS customer_id, gender, CAST(CASE WHEN lower(senior_citizen) = 'yes' THEN 1 ELSE coalesce(TRY_CAST(trunc(CASE WHEN coalesce(regexp_full_match(trim(senior_citizen), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(trim(senior_citizen) AS DOUBLE) END) AS INTEGER), 0) END AS INTEGER) AS senior_citizen,
         partner, dependents, TRY_CAST(trunc(CASE WHEN coalesce(regexp_full_match(trim(tenure_months), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(trim(tenure_months) AS DOUBLE) END) AS INTEGER) AS tenure, phone_service, multiple_lines, internet_service,
         online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies,
         contract, paperless_billing, payment_method, CASE WHEN coalesce(regexp_full_match(trim(monthly_charges), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(trim(monthly_charges) AS DOUBLE) END AS monthly_charges,
         coalesce(CASE WHEN coalesce(regexp_full_match(trim(total_charges), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(trim(total_charges) AS DOUBLE) END, 0.0) AS total_charges, churn_label AS churn
  FROM (SELECT DISTINCT * FROM subscriber_extract)
  WHERE (CASE WHEN customerid IS NULL OR trim(customerid) = '' THEN 'missing_key' WHEN NOT coalesce(regexp_full_match(trim(tenure_months), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN 'bad_tenure' WHEN NOT coalesce(regexp_full_match(trim(monthly_charges), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN 'bad_monthly_charges' END) IS NULL
),
rows AS (
  SELECT CAST(date_trunc('month', extracted_at) AS DATE) AS month, gender, senior_citizen, partner, dependents, tenure, contract, paperless_billing, payment_method, phone_service, multiple_lines, internet_service, online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies, monthly_charges, total_charges, churn FROM conformed
  UNION ALL SELECT NULL, gender, senior_citizen, partner, dependents, tenure, contract, paperless_billing, payment_method, phone_service, multiple_lines, internet_service, online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies, monthly_charges, total_charges, churn FROM subscribers
),
months AS (SELECT month, count(*) AS new_rows FROM rows WHERE month IS NOT NULL GROUP BY month),
texts AS (SELECT month, unnest(['gender', 'senior_citizen', 'partner', 'dependents', 'contract', 'paperless_billing', 'payment_method', 'phone_service', 'multiple_lines', 'internet_service', 'online_security', 'online_backup', 'device_protection', 'tech_support', 'streaming_tv', 'streaming_movies', 'churn']) AS attribute, unnest([gender, CAST(senior_citizen AS VARCHAR), partner, dependents, contract, paperless_billing, payment_method, phone_service, multiple_lines, internet_service, online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies, churn]) AS value FROM rows),
text_shares AS (
  SELECT month, attribute, value, count(*) / sum(count(*)) OVER (PARTITION BY month, attribute) AS share FROM texts GROUP BY month, attribute, value
),
text_distances AS (
  SELECT m.month, v.attribute, sum(abs(coalesce(n.share, 0) - coalesce(s.share, 0))) / 2 AS distance
  FROM months m CROSS JOIN (SELECT DISTINCT attribute, value FROM text_shares) v
  LEFT JOIN text_shares n ON n.month = m.month AND n.attribute = v.attribute AND n.value IS NOT DISTINCT FROM v.value
  LEFT JOIN text_shares s ON s.month IS NULL AND s.attribute = v.attribute AND s.value IS NOT DISTINCT FROM v.value
  GROUP BY m.month, v.attribute
),
numbers AS (
  SELECT * FROM (
    SELECT month, unnest(['tenure', 'monthly_charges', 'total_charges']) AS attribute,
           unnest([CAST(tenure AS DOUBLE), monthly_charges, CASE WHEN coalesce(CAST(total_charges AS VARCHAR), 'nan') = 'nan' THEN 0 ELSE total_charges END]) AS value
    FROM rows
  ) WHERE coalesce(CAST(value AS VARCHAR), 'nan') <> 'nan'
),
number_counts AS (SELECT month, attribute, value, count(*) AS n FROM numbers GROUP BY ALL),
steps AS (
  SELECT m.month, v.attribute, v.value,
         sum(coalesce(n.n, 0)) OVER w / sum(n.n) OVER (PARTITION BY m.month, v.attribute) AS new_share,
         sum(coalesce(s.n, 0)) OVER w / sum(s.n) OVER (PARTITION BY m.month, v.attribute) AS stored_share
  FROM months m CROSS JOIN (SELECT DISTINCT attribute, value FROM number_counts) v
  LEFT JOIN number_counts n ON n.month = m.month AND n.attribute = v.attribute AND n.value = v.value
  LEFT JOIN number_counts s ON s.month IS NULL AND s.attribute = v.attribute AND s.value = v.value
  WINDOW w AS (PARTITION BY m.month, v.attribute ORDER BY v.value)
),
distances AS (
  SELECT * FROM text_distances UNION ALL SELECT month, attribute, max(abs(new_share - stored_share)) FROM steps GROUP BY month, attribute
)
SELECT month, attribute, new_rows, distance FROM distances JOIN months USING (month)
