SELECT customer_id, total_charges, CASE WHEN total_charges IS NULL OR CAST(total_charges AS VARCHAR) = 'nan' THEN 0.0 ELSE total_charges END AS total_charges_filled
FROM subscribers
