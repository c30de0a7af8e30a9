WITH invoices AS (
  SELECT * FROM billing_transactions
  QUALIFY row_number() OVER (PARTITION BY invoice_id
    ORDER BY posted_at DESC NULLS LAST, billed_at DESC, amount DESC NULLS LAST, kind DESC NULLS LAST, payment_method DESC NULLS LAST, customer_id DESC) = 1
),
billed AS (
  SELECT customer_id, CAST(date_trunc('month', billed_at) AS DATE) AS month, sum(coalesce(amount, 0)) AS revenue FROM invoices GROUP BY ALL
),
first AS (SELECT customer_id, min(month) AS first_month FROM billed GROUP BY customer_id),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM billed),
pairs AS (
  SELECT coalesce(b.month, CAST(p.month + INTERVAL 1 MONTH AS DATE)) AS month, coalesce(b.customer_id, p.customer_id) AS customer_id,
         b.revenue AS now, p.revenue AS before
  FROM billed b FULL JOIN billed p ON b.customer_id = p.customer_id AND b.month = CAST(p.month + INTERVAL 1 MONTH AS DATE)
),
kinds AS (
  SELECT p.*, CASE WHEN now IS NULL THEN 'lost' WHEN before IS NOT NULL THEN 'kept' WHEN p.month = first_month THEN 'new' ELSE 'returning' END AS kind
  FROM pairs p JOIN first USING (customer_id)
)
SELECT m.month, coalesce(sum(before), 0) AS opening_revenue,
       coalesce(sum(now) FILTER (kind = 'new'), 0) AS new_revenue, coalesce(sum(now) FILTER (kind = 'returning'), 0) AS returning_revenue,
       coalesce(sum(now - before) FILTER (kind = 'kept' AND now > before), 0) AS expansion,
       coalesce(sum(now - before) FILTER (kind = 'kept' AND now < before), 0) AS contraction,
       coalesce(-sum(before) FILTER (kind = 'lost'), 0) AS lost_revenue, coalesce(sum(now), 0) AS closing_revenue,
       count(*) FILTER (kind = 'new') AS new_accounts, count(*) FILTER (kind = 'returning') AS returning_accounts,
       count(*) FILTER (kind = 'lost') AS lost_accounts, count(now) AS billed_accounts
FROM months m LEFT JOIN kinds k ON k.month = m.month
GROUP BY m.month
