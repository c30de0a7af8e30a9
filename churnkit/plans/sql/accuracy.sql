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
SELECT model_version, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN label = prediction THEN 1 ELSE 0 END) AS BIGINT) AS correct,
       CAST(sum(CASE WHEN label = prediction THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS accuracy
FROM ev GROUP BY model_version
