SELECT customer_id, tenure, monthly_charges, CASE WHEN total_charges IS NULL OR CAST(total_charges AS VARCHAR) = 'nan' THEN 0.0 ELSE total_charges END AS total_charges,
       CAST(CAST(coalesce(online_security = 'Yes', false) AS INTEGER) + CAST(coalesce(online_backup = 'Yes', false) AS INTEGER) + CAST(coalesce(device_protection = 'Yes', false) AS INTEGER) + CAST(coalesce(tech_support = 'Yes', false) AS INTEGER) + CAST(coalesce(streaming_tv = 'Yes', false) AS INTEGER) + CAST(coalesce(streaming_movies = 'Yes', false) AS INTEGER) AS INTEGER) AS total_additional_services
FROM subscribers
