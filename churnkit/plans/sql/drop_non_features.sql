SELECT customer_id, gender, senior_citizen, partner, dependents, tenure, contract, paperless_billing,
       payment_method, phone_service, multiple_lines, internet_service, online_security, online_backup,
       device_protection, tech_support, streaming_tv, streaming_movies, monthly_charges, total_charges, churn
FROM subscribers
