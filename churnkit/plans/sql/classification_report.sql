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
cm AS (
  SELECT model_version,
         CAST(sum(CASE WHEN label = 0 AND prediction = 0 THEN 1 ELSE 0 END) AS DOUBLE) AS tn,
         CAST(sum(CASE WHEN label = 0 AND prediction = 1 THEN 1 ELSE 0 END) AS DOUBLE) AS fp,
         CAST(sum(CASE WHEN label = 1 AND prediction = 0 THEN 1 ELSE 0 END) AS DOUBLE) AS fn,
         CAST(sum(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END) AS DOUBLE) AS tp
  FROM ev GROUP BY model_version
),
pr AS (
  SELECT model_version, tn, fp, fn, tp, tn + fp + fn + tp AS total,
         CASE WHEN (tn + fn) = 0 THEN 0.0 ELSE (tn) / (tn + fn) END AS p0, CASE WHEN (tn + fp) = 0 THEN 0.0 ELSE (tn) / (tn + fp) END AS r0, CASE WHEN (tp + fp) = 0 THEN 0.0 ELSE (tp) / (tp + fp) END AS p1, CASE WHEN (tp + fn) = 0 THEN 0.0 ELSE (tp) / (tp + fn) END AS r1, tn + fp AS s0, tp + fn AS s1
  FROM cm
),
f AS (
  SELECT *, CASE WHEN (p0 + r0) = 0 THEN 0.0 ELSE (2 * p0 * r0) / (p0 + r0) END AS f0, CASE WHEN (p1 + r1) = 0 THEN 0.0 ELSE (2 * p1 * r1) / (p1 + r1) END AS f1 FROM pr
)
SELECT model_version, '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL
SELECT model_version, '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL
SELECT model_version, 'accuracy', NULL, NULL, CASE WHEN (total) = 0 THEN 0.0 ELSE (tn + tp) / (total) END, CAST(total AS BIGINT) FROM f
UNION ALL
SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(total AS BIGINT) FROM f
UNION ALL
SELECT model_version, 'weighted avg', CASE WHEN (total) = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / (total) END, CASE WHEN (total) = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / (total) END,
       CASE WHEN (total) = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / (total) END, CAST(total AS BIGINT) FROM f
