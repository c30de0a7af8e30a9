WITH b AS (
  SELECT *, CASE WHEN tenure IS NULL THEN '5_plus_years' WHEN tenure <= 12 THEN '0_1_year' WHEN tenure <= 24 THEN '1_2_years' WHEN tenure <= 36 THEN '2_3_years' WHEN tenure <= 48 THEN '3_4_years' WHEN tenure <= 60 THEN '4_5_years' ELSE '5_plus_years' END AS tenure_group, CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END AS churned_flag, CASE WHEN total_charges IS NULL OR CAST(total_charges AS VARCHAR) = 'nan' THEN 0.0 ELSE total_charges END AS filled_total
  FROM subscribers
),
long AS (
  SELECT 'gender' AS attribute, CAST(gender AS VARCHAR) AS level, churned_flag, filled_total FROM b
  UNION ALL
  SELECT 'senior_citizen' AS attribute, CAST(senior_citizen AS VARCHAR) AS level, churned_flag, filled_total FROM b
  UNION ALL
  SELECT 'partner' AS attribute, CAST(partner AS VARCHAR) AS level, churned_flag, filled_total FROM b
  UNION ALL
  SELECT 'dependents' AS attribute, CAST(dependents AS VARCHAR) AS level, churned_flag, filled_total FROM b
  UNION ALL
  SELECT 'contract' AS attribute, CAST(contract AS VARCHAR) AS level, churned_flag, filled_total FROM b
  UNION ALL
  SELECT 'paperless_billing' AS attribute, CAST(paperless_billing AS VARCHAR) AS level, churned_flag, filled_total FROM b
  UNION ALL
  SELECT 'payment_method' AS attribute, CAST(payment_method AS VARCHAR) AS level, churned_flag, filled_total FROM b
  UNION ALL
  SELECT 'phone_service' AS attribute, CAST(phone_service AS VARCHAR) AS level, churned_flag, filled_total FROM b
  UNION ALL
  SELECT 'multiple_lines' AS attribute, CAST(multiple_lines AS VARCHAR) AS level, churned_flag, filled_total FROM b
  UNION ALL
  SELECT 'internet_service' AS attribute, CAST(internet_service AS VARCHAR) AS level, churned_flag, filled_total FROM b
  UNION ALL
  SELECT 'online_security' AS attribute, CAST(online_security AS VARCHAR) AS level, churned_flag, filled_total FROM b
  UNION ALL
  SELECT 'online_backup' AS attribute, CAST(online_backup AS VARCHAR) AS level, churned_flag, filled_total FROM b
  UNION ALL
  SELECT 'device_protection' AS attribute, CAST(device_protection AS VARCHAR) AS level, churned_flag, filled_total FROM b
  UNION ALL
  SELECT 'tech_support' AS attribute, CAST(tech_support AS VARCHAR) AS level, churned_flag, filled_total FROM b
  UNION ALL
  SELECT 'streaming_tv' AS attribute, CAST(streaming_tv AS VARCHAR) AS level, churned_flag, filled_total FROM b
  UNION ALL
  SELECT 'streaming_movies' AS attribute, CAST(streaming_movies AS VARCHAR) AS level, churned_flag, filled_total FROM b
  UNION ALL
  SELECT 'tenure_group' AS attribute, CAST(tenure_group AS VARCHAR) AS level, churned_flag, filled_total FROM b
  UNION ALL
  SELECT 'segment' AS attribute, CAST(segment AS VARCHAR) AS level, churned_flag, filled_total FROM b
),
g AS (
  SELECT attribute, level, CAST(count(*) AS BIGINT) AS customers, CAST(sum(churned_flag) AS BIGINT) AS churned,
         avg(filled_total) AS avg_total_charges
  FROM long GROUP BY attribute, level
),
r AS (
  SELECT *, CAST(churned AS DOUBLE) / customers AS churn_rate,
         CAST(sum(churned) OVER (PARTITION BY attribute) AS DOUBLE) / sum(customers) OVER (PARTITION BY attribute) AS base_rate
  FROM g
)
SELECT attribute, level, customers, churned, churn_rate,
       CASE WHEN base_rate > 0 THEN churn_rate / base_rate END AS lift, avg_total_charges
FROM r
