WITH written AS (
  SELECT customer_id, 'stored' AS place FROM subscribers
  UNION ALL SELECT customerid, 'extract' FROM subscriber_extract
  UNION ALL SELECT customer_id, 'billing' FROM billing_transactions
  UNION ALL SELECT customer_id, 'scores' FROM churn_scores
),
keys AS (
  SELECT customer_id, lower(regexp_replace(customer_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS plain,
         bool_or(place = 'stored') AS stored, count(*) FILTER (place = 'extract') AS extract_rows,
         count(*) FILTER (place = 'billing') AS billing_rows, count(*) FILTER (place = 'scores') AS score_rows
  FROM written GROUP BY customer_id
)
SELECT customer_id,
       first_value(customer_id) OVER (PARTITION BY plain ORDER BY stored DESC, CASE WHEN stored THEN 0 ELSE extract_rows + billing_rows + score_rows END DESC, customer_id) AS account_key,
       bool_or(stored) OVER (PARTITION BY plain) AS is_stored, extract_rows, billing_rows, score_rows
FROM keys WHERE plain <> ''
