WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, model_version ORDER BY scored_at DESC, score_id DESC) AS rn,
           count(*) OVER (PARTITION BY customer_id, model_version) AS score_rows
    FROM churn_scores
  ) WHERE rn = 1
)
SELECT customer_id, model_version, score_id, scored_at, churn_probability, predicted_clv, CAST(score_rows AS BIGINT) AS score_rows
FROM latest
