WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM churn_scores WHERE model_version = 'churn-2026.09'
  ) WHERE rn = 1
),
c AS (
  SELECT s.segment, l.customer_id, l.churn_probability, l.predicted_clv,
         l.churn_probability * l.predicted_clv AS expected_loss
  FROM latest l JOIN subscribers s ON l.customer_id = s.customer_id
  WHERE s.segment IS NOT NULL
    AND l.churn_probability IS NOT NULL AND NOT CAST(l.churn_probability AS VARCHAR) = 'nan'
    AND l.predicted_clv IS NOT NULL AND NOT CAST(l.predicted_clv AS VARCHAR) = 'nan'
),
r AS (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY expected_loss DESC, customer_id) AS rank FROM c)
SELECT segment, CAST(rank AS INTEGER) AS rank, customer_id, churn_probability, predicted_clv, expected_loss
FROM r WHERE rank <= 100
