WITH b AS (
  SELECT customer_id, CAST(tenure AS DOUBLE) AS tenure, monthly_charges, CASE WHEN total_charges IS NULL OR CAST(total_charges AS VARCHAR) = 'nan' THEN 0.0 ELSE total_charges END AS total_charges,
         CAST(CAST(coalesce(online_security = 'Yes', false) AS INTEGER) + CAST(coalesce(online_backup = 'Yes', false) AS INTEGER) + CAST(coalesce(device_protection = 'Yes', false) AS INTEGER) + CAST(coalesce(tech_support = 'Yes', false) AS INTEGER) + CAST(coalesce(streaming_tv = 'Yes', false) AS INTEGER) + CAST(coalesce(streaming_movies = 'Yes', false) AS INTEGER) AS DOUBLE) AS total_additional_services,
         CASE WHEN tenure IS NULL OR tenure + 1 = 0 THEN NULL ELSE (CASE WHEN total_charges IS NULL OR CAST(total_charges AS VARCHAR) = 'nan' THEN 0.0 ELSE total_charges END) / CAST(tenure + 1 AS DOUBLE) END AS avg_monthly_charge
  FROM subscribers
),
f AS (SELECT *, monthly_charges - avg_monthly_charge AS charge_difference FROM b),
m AS (
  SELECT 'tenure' AS column_name, CAST(count(tenure) AS BIGINT) AS n, avg(tenure) AS mean, stddev_pop(tenure) AS std FROM f
  UNION ALL
  SELECT 'monthly_charges' AS column_name, CAST(count(monthly_charges) AS BIGINT) AS n, avg(monthly_charges) AS mean, stddev_pop(monthly_charges) AS std FROM f
  UNION ALL
  SELECT 'total_charges' AS column_name, CAST(count(total_charges) AS BIGINT) AS n, avg(total_charges) AS mean, stddev_pop(total_charges) AS std FROM f
  UNION ALL
  SELECT 'total_additional_services' AS column_name, CAST(count(total_additional_services) AS BIGINT) AS n, avg(total_additional_services) AS mean, stddev_pop(total_additional_services) AS std FROM f
  UNION ALL
  SELECT 'avg_monthly_charge' AS column_name, CAST(count(avg_monthly_charge) AS BIGINT) AS n, avg(avg_monthly_charge) AS mean, stddev_pop(avg_monthly_charge) AS std FROM f
  UNION ALL
  SELECT 'charge_difference' AS column_name, CAST(count(charge_difference) AS BIGINT) AS n, avg(charge_difference) AS mean, stddev_pop(charge_difference) AS std FROM f
)
SELECT column_name, n, mean, std, CASE WHEN std IS NULL OR std = 0 OR CAST(std AS VARCHAR) = 'nan' THEN 1.0 ELSE std END AS scale
FROM m
