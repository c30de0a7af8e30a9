WITH t AS (
  SELECT file_name, received_at, customerid AS customer_id, CASE WHEN customerid IS NULL OR trim(customerid) = '' THEN 'missing_key' WHEN NOT coalesce(regexp_full_match(trim(tenure_months), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN 'bad_tenure' WHEN NOT coalesce(regexp_full_match(trim(monthly_charges), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN 'bad_monthly_charges' END AS reason,
         customerid IN (SELECT customer_id FROM subscribers) AS stored
  FROM subscriber_extract
)
SELECT file_name, min(received_at) AS first_received_at, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE reason = 'missing_key') AS BIGINT) AS rejected_missing_key,
       CAST(count(*) FILTER (WHERE reason = 'bad_tenure') AS BIGINT) AS rejected_bad_tenure,
       CAST(count(*) FILTER (WHERE reason = 'bad_monthly_charges') AS BIGINT) AS rejected_bad_monthly_charges,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS conformed,
       CAST(count(*) FILTER (WHERE reason IS NULL AND coalesce(stored, false)) AS BIGINT) AS stored_rows,
       CAST(count(DISTINCT CASE WHEN reason IS NULL AND NOT coalesce(stored, false) THEN customer_id END) AS BIGINT) AS new_keys
FROM t GROUP BY file_name
