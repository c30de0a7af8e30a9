WITH billed AS (
  SELECT customer_id, max(billed_at) AS last_billed_at, count(DISTINCT invoice_id) AS frequency, coalesce(sum(amount), 0.0) AS monetary
  FROM (SELECT DISTINCT * FROM billing_transactions WHERE billed_at < TIMESTAMP '2026-12-01 00:00:00')
  GROUP BY customer_id
),
scored AS (
  SELECT customer_id, scored_at, CASE WHEN CAST(churn_probability AS VARCHAR) <> 'nan' THEN churn_probability END AS churn_probability,
         CASE WHEN CAST(predicted_clv AS VARCHAR) <> 'nan' THEN predicted_clv END AS predicted_clv
  FROM churn_scores WHERE model_version = 'churn-2026.09'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, score_id DESC) = 1
)
SELECT s.customer_id, s.segment, s.contract, s.tenure, s.monthly_charges, s.churn, b.last_billed_at,
       CAST(date_diff('day', CAST(b.last_billed_at AS DATE), DATE '2026-12-01') AS INTEGER) AS recency_days,
       coalesce(b.frequency, 0) AS frequency, coalesce(b.monetary, 0.0) AS monetary, p.scored_at, p.churn_probability,
       CASE WHEN p.churn_probability > 0.6 THEN 'High' WHEN p.churn_probability > 0.3 THEN 'Medium'
            WHEN p.churn_probability IS NOT NULL THEN 'Low' END AS risk_level,
       p.predicted_clv
FROM subscribers s LEFT JOIN billed b USING (customer_id) LEFT JOIN scored p USING (customer_id)
