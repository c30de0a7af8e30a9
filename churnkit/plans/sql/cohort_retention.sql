WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', billed_at) AS DATE) AS month FROM billing_transactions WHERE kind = 'charge'
),
first AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM active),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY cohort_month)
SELECT s.cohort_month, CAST(date_diff('month', s.cohort_month, m.month) AS INTEGER) AS months_since, s.cohort_size,
       count(a.customer_id) AS active_accounts, count(a.customer_id) / s.cohort_size AS retention
FROM sizes s JOIN months m ON m.month >= s.cohort_month
LEFT JOIN (SELECT * FROM active JOIN first USING (customer_id)) a ON a.cohort_month = s.cohort_month AND a.month = m.month
GROUP BY s.cohort_month, m.month, s.cohort_size
