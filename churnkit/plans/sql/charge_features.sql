WITH b AS (
  SELECT customer_id, monthly_charges,
         CASE WHEN tenure IS NULL OR tenure + 1 = 0 THEN NULL ELSE (CASE WHEN total_charges IS NULL OR CAST(total_charges AS VARCHAR) = 'nan' THEN 0.0 ELSE total_charges END) / CAST(tenure + 1 AS DOUBLE) END AS avg_monthly_charge
  FROM subscribers
)
SELECT customer_id, avg_monthly_charge, monthly_charges - avg_monthly_charge AS charge_difference
FROM b
