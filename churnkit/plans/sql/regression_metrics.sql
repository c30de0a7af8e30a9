WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, model_version ORDER BY scored_at DESC, score_id DESC) AS rn,
           count(*) OVER (PARTITION BY customer_id, model_version) AS score_rows
    FROM churn_scores
  ) WHERE rn = 1
),
r AS (
  SELECT l.model_version, l.predicted_clv AS predicted,
         CASE WHEN s.total_charges IS NULL OR CAST(s.total_charges AS VARCHAR) = 'nan' THEN 0.0 ELSE s.total_charges END AS actual
  FROM latest l JOIN subscribers s ON l.customer_id = s.customer_id
  WHERE l.predicted_clv IS NOT NULL
)
SELECT model_version, CAST(count(*) AS BIGINT) AS rows,
       avg((predicted - actual) * (predicted - actual)) AS mse,
       avg(abs(predicted - actual)) AS mae,
       CASE WHEN var_pop(actual) * count(*) > 0
            THEN 1 - sum((predicted - actual) * (predicted - actual)) / (var_pop(actual) * count(*)) END AS r2
FROM r GROUP BY model_version
