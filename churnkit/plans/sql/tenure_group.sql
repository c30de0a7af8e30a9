SELECT customer_id, tenure, CASE WHEN tenure IS NULL THEN '5_plus_years' WHEN tenure <= 12 THEN '0_1_year' WHEN tenure <= 24 THEN '1_2_years' WHEN tenure <= 36 THEN '2_3_years' WHEN tenure <= 48 THEN '3_4_years' WHEN tenure <= 60 THEN '4_5_years' ELSE '5_plus_years' END AS tenure_group
FROM subscribers
