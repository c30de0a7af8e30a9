WITH m AS (
  SELECT customer_id, max(billed_at) AS last_billed_at,
         CAST(date_diff('day', CAST(max(billed_at) AS DATE), DATE '2026-12-01') AS INTEGER) AS recency_days,
         CAST(count(DISTINCT invoice_id) AS BIGINT) AS frequency,
         coalesce(sum(amount), 0.0) AS monetary
  FROM (SELECT DISTINCT * FROM billing_transactions WHERE billed_at < TIMESTAMP '2026-12-01 00:00:00')
  GROUP BY customer_id
)
SELECT customer_id, last_billed_at, recency_days, frequency, monetary FROM m
