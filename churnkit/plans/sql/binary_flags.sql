SELECT customer_id,
       CAST(coalesce(gender = 'Female', false) AS INTEGER) AS gender,
       CAST(coalesce(partner = 'Yes', false) AS INTEGER) AS partner,
       CAST(coalesce(dependents = 'Yes', false) AS INTEGER) AS dependents,
       CAST(coalesce(phone_service = 'Yes', false) AS INTEGER) AS phone_service,
       CAST(coalesce(paperless_billing = 'Yes', false) AS INTEGER) AS paperless_billing
FROM subscribers
