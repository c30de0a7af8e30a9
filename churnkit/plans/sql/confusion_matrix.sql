WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, model_version ORDER BY scored_at DESC, score_id DESC) AS rn,
           count(*) OVER (PARTITION BY customer_id, model_version) AS score_rows
    FROM churn_scores
  ) WHERE rn = 1
),
ev AS (
  SELECT l.model_version, l.customer_id,
         CASE WHEN s.churn = 'Yes' THEN 1 ELSE 0 END AS label,
         l.churn_probability AS score,
         CASE WHEN l.churn_probability > 0.5 THEN 1 ELSE 0 END AS prediction
  FROM latest l JOIN subscribers s ON l.customer_id = s.customer_id
  WHERE l.churn_probability IS NOT NULL AND NOT CAST(l.churn_probability AS VARCHAR) = 'nan'
)
SELECT v.model_version, a.actual, p.predicted, CAST(count(ev.customer_id) AS BIGINT) AS count
FROM (SELECT DISTINCT model_version FROM ev) v
CROSS JOIN (VALUES (0), (1)) a(actual)
CROSS JOIN (VALUES (0), (1)) p(predicted)
LEFT JOIN ev ON ev.model_version = v.model_version AND ev.label = a.actual AND ev.prediction = p.predicted
GROUP BY v.model_version, a.actual, p.predicted
