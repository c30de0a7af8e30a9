WITH t AS (SELECT customerid, CASE WHEN customerid IS NULL OR trim(customerid) = '' THEN 'missing_key' WHEN NOT coalesce(regexp_full_match(trim(tenure_months), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN 'bad_tenure' WHEN NOT coalesce(regexp_full_match(trim(monthly_charges), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN 'bad_monthly_charges' END AS reason FROM subscriber_extract),
per_key AS (SELECT customerid AS customer_id, count(*) AS rows FROM t WHERE reason IS NULL GROUP BY customerid),
new AS (SELECT * FROM per_key WHERE customer_id NOT IN (SELECT customer_id FROM subscribers)),
stored AS (SELECT count(*) AS n FROM subscribers)
SELECT 'rows_read' AS measure, CAST(count(*) AS BIGINT) AS value FROM t
UNION ALL SELECT 'rejected_missing_key', CAST(count(*) FILTER (WHERE reason = 'missing_key') AS BIGINT) FROM t
UNION ALL SELECT 'rejected_bad_tenure', CAST(count(*) FILTER (WHERE reason = 'bad_tenure') AS BIGINT) FROM t
UNION ALL SELECT 'rejected_bad_monthly_charges', CAST(count(*) FILTER (WHERE reason = 'bad_monthly_charges') AS BIGINT) FROM t
UNION ALL SELECT 'rows_conformed', CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) FROM t
UNION ALL SELECT 'stored_before', CAST(n AS BIGINT) FROM stored
UNION ALL SELECT 'new_keys', CAST(count(*) AS BIGINT) FROM new
UNION ALL SELECT 'duplicate_new_keys', CAST(count(*) FILTER (WHERE rows >= 2) AS BIGINT) FROM new
UNION ALL SELECT 'inserted', CAST(count(*) AS BIGINT) FROM new
UNION ALL SELECT 'stored_after', CAST((SELECT n FROM stored) + count(*) AS BIGINT) FROM new
