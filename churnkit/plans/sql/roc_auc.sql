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
),
sc AS (
  SELECT model_version, score, sum(label) AS pos, sum(1 - label) AS neg FROM ev GROUP BY model_version, score
),
ranked AS (
  SELECT *,
         coalesce(sum(neg) OVER (PARTITION BY model_version ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
         coalesce(sum(pos) OVER (PARTITION BY model_version ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_below
  FROM sc
)
SELECT model_version, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(CAST(pos AS DOUBLE) * (neg_below + neg * 0.5)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS roc_auc
FROM ranked GROUP BY model_version
