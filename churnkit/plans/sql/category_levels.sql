WITH b AS (SELECT *, CASE WHEN tenure IS NULL THEN '5_plus_years' WHEN tenure <= 12 THEN '0_1_year' WHEN tenure <= 24 THEN '1_2_years' WHEN tenure <= 36 THEN '2_3_years' WHEN tenure <= 48 THEN '3_4_years' WHEN tenure <= 60 THEN '4_5_years' ELSE '5_plus_years' END AS tenure_group FROM subscribers),
long AS (
  SELECT 'contract' AS column_name, CAST(contract AS VARCHAR) AS level FROM b
  UNION ALL
  SELECT 'payment_method' AS column_name, CAST(payment_method AS VARCHAR) AS level FROM b
  UNION ALL
  SELECT 'multiple_lines' AS column_name, CAST(multiple_lines AS VARCHAR) AS level FROM b
  UNION ALL
  SELECT 'internet_service' AS column_name, CAST(internet_service AS VARCHAR) AS level FROM b
  UNION ALL
  SELECT 'online_security' AS column_name, CAST(online_security AS VARCHAR) AS level FROM b
  UNION ALL
  SELECT 'online_backup' AS column_name, CAST(online_backup AS VARCHAR) AS level FROM b
  UNION ALL
  SELECT 'device_protection' AS column_name, CAST(device_protection AS VARCHAR) AS level FROM b
  UNION ALL
  SELECT 'tech_support' AS column_name, CAST(tech_support AS VARCHAR) AS level FROM b
  UNION ALL
  SELECT 'streaming_tv' AS column_name, CAST(streaming_tv AS VARCHAR) AS level FROM b
  UNION ALL
  SELECT 'streaming_movies' AS column_name, CAST(streaming_movies AS VARCHAR) AS level FROM b
  UNION ALL
  SELECT 'tenure_group' AS column_name, CAST(tenure_group AS VARCHAR) AS level FROM b
),
c AS (SELECT column_name, level, count(*) AS rows FROM long WHERE level IS NOT NULL GROUP BY column_name, level)
SELECT column_name, level,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS INTEGER) AS level_index,
       row_number() OVER (PARTITION BY column_name ORDER BY level) = 1 AS dropped,
       CAST(rows AS BIGINT) AS rows
FROM c
