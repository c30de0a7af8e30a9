SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY row_no) AS INTEGER) AS row_no,
       nullif(customerid, '') AS customerid,
       nullif(gender, '') AS gender,
       nullif(senior_citizen, '') AS senior_citizen,
       nullif(partner, '') AS partner,
       nullif(dependents, '') AS dependents,
       nullif(tenure_months, '') AS tenure_months,
       nullif(phone_service, '') AS phone_service,
       nullif(multiple_lines, '') AS multiple_lines,
       nullif(internet_service, '') AS internet_service,
       nullif(online_security, '') AS online_security,
       nullif(online_backup, '') AS online_backup,
       nullif(device_protection, '') AS device_protection,
       nullif(tech_support, '') AS tech_support,
       nullif(streaming_tv, '') AS streaming_tv,
       nullif(streaming_movies, '') AS streaming_movies,
       nullif(contract, '') AS contract,
       nullif(paperless_billing, '') AS paperless_billing,
       nullif(payment_method, '') AS payment_method,
       nullif(monthly_charges, '') AS monthly_charges,
       nullif(total_charges, '') AS total_charges,
       nullif(churn_label, '') AS churn_label
FROM subscriber_extract
