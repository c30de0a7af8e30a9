WITH f AS (
  SELECT customer_id, CAST(tenure AS DOUBLE) AS t, monthly_charges AS m, CASE WHEN total_charges IS NULL OR CAST(total_charges AS VARCHAR) = 'nan' THEN 0.0 ELSE total_charges END AS tc, CAST(CAST(coalesce(online_security = 'Yes', false) AS INTEGER) + CAST(coalesce(online_backup = 'Yes', false) AS INTEGER) + CAST(coalesce(device_protection = 'Yes', false) AS INTEGER) + CAST(coalesce(tech_support = 'Yes', false) AS INTEGER) + CAST(coalesce(streaming_tv = 'Yes', false) AS INTEGER) + CAST(coalesce(streaming_movies = 'Yes', false) AS INTEGER) AS DOUBLE) AS s
  FROM subscribers
),
mo AS (
  SELECT avg(t) AS mt, CASE WHEN coalesce(stddev_pop(t), 0) = 0 THEN 1.0 ELSE stddev_pop(t) END AS st,
         avg(m) AS mm, CASE WHEN coalesce(stddev_pop(m), 0) = 0 THEN 1.0 ELSE stddev_pop(m) END AS sm,
         avg(tc) AS mtc, CASE WHEN coalesce(stddev_pop(tc), 0) = 0 THEN 1.0 ELSE stddev_pop(tc) END AS stc,
         avg(s) AS ms, CASE WHEN coalesce(stddev_pop(s), 0) = 0 THEN 1.0 ELSE stddev_pop(s) END AS ss
  FROM f
),
z AS (SELECT customer_id, (t - mt) / st AS zt, (m - mm) / sm AS zm, (tc - mtc) / stc AS ztc, (s - ms) / ss AS zs FROM f, mo),
d AS (
  SELECT z.customer_id, c.segment,
         (zt - c.tenure) * (zt - c.tenure) + (zm - c.monthly_charges) * (zm - c.monthly_charges)
         + (ztc - c.total_charges) * (ztc - c.total_charges)
         + (zs - c.total_additional_services) * (zs - c.total_additional_services) AS dist
  FROM z, segment_centroids c
),
a AS (
  SELECT customer_id,
         CASE WHEN bool_or(dist IS NULL) THEN NULL ELSE arg_min(segment, struct_pack(d := dist, s := segment)) END AS segment
  FROM d GROUP BY customer_id
)
SELECT customer_id, CAST(segment AS INTEGER) AS segment,
       CASE WHEN segment IS NOT NULL THEN 'Segment ' || CAST(segment AS VARCHAR) END AS segment_label
FROM a
