WITH conformed AS (
  SELECT file_name, row_no, extracted_at, received_at, customerid AS customer_id, gender, CAST(CASE WHEN lower(senior_citizen) = 'yes' THEN 1 ELSE coalesce(TRY_CAST(trunc(CASE WHEN coalesce(regexp_full_match(trim(senior_citizen), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(trim(senior_citizen) AS DOUBLE) END) AS INTEGER), 0) END AS INTEGER) AS senior_citizen,
         partner, dependents, TRY_CAST(trunc(CASE WHEN coalesce(regexp_full_match(trim(tenure_months), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(trim(tenure_months) AS DOUBLE) END) AS INTEGER) AS tenure, phone_service, multiple_lines, internet_service,
         online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies,
         contract, paperless_billing, payment_method, CASE WHEN coalesce(regexp_full_match(trim(monthly_charges), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(trim(monthly_charges) AS DOUBLE) END AS monthly_charges,
         coalesce(CASE WHEN coalesce(regexp_full_match(trim(total_charges), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(trim(total_charges) AS DOUBLE) END, 0.0) AS total_charges, churn_label AS churn
  FROM subscriber_extract
  WHERE (CASE WHEN customerid IS NULL OR trim(customerid) = '' THEN 'missing_key' WHEN NOT coalesce(regexp_full_match(trim(tenure_months), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN 'bad_tenure' WHEN NOT coalesce(regexp_full_match(trim(monthly_charges), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN 'bad_monthly_charges' END) IS NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY received_at, file_name, row_no,
    gender NULLS FIRST, senior_citizen NULLS FIRST, partner NULLS FIRST, dependents NULLS FIRST, tenure NULLS FIRST, phone_service NULLS FIRST, multiple_lines NULLS FIRST, internet_service NULLS FIRST, online_security NULLS FIRST, online_backup NULLS FIRST, device_protection NULLS FIRST, tech_support NULLS FIRST, streaming_tv NULLS FIRST, streaming_movies NULLS FIRST, contract NULLS FIRST, paperless_billing NULLS FIRST, payment_method NULLS FIRST, monthly_charges NULLS FIRST, total_charges NULLS FIRST, churn NULLS FIRST) AS rn FROM conformed
),
new AS (
SELECT customer_id, file_name, row_no, received_at, gender, senior_citizen, partner, dependents, tenure, phone_service,
       multiple_lines, internet_service, online_security, online_backup, device_protection, tech_support, streaming_tv,
       streaming_movies, contract, paperless_billing, payment_method, monthly_charges, total_charges, churn
FROM ranked
WHERE rn = 1 AND customer_id NOT IN (SELECT customer_id FROM subscribers)
),
sb AS (SELECT customer_id, CAST(tenure AS DOUBLE) AS tenure, monthly_charges, CASE WHEN total_charges IS NULL OR CAST(total_charges AS VARCHAR) = 'nan' THEN 0.0 ELSE total_charges END AS total_charges,
         CAST(CAST(coalesce(online_security = 'Yes', false) AS INTEGER) + CAST(coalesce(online_backup = 'Yes', false) AS INTEGER) + CAST(coalesce(device_protection = 'Yes', false) AS INTEGER) + CAST(coalesce(tech_support = 'Yes', false) AS INTEGER) + CAST(coalesce(streaming_tv = 'Yes', false) AS INTEGER) + CAST(coalesce(streaming_movies = 'Yes', false) AS INTEGER) AS DOUBLE) AS total_additional_services,
         CASE WHEN tenure IS NULL OR tenure + 1 = 0 THEN NULL ELSE (CASE WHEN total_charges IS NULL OR CAST(total_charges AS VARCHAR) = 'nan' THEN 0.0 ELSE total_charges END) / CAST(tenure + 1 AS DOUBLE) END AS avg_monthly_charge
  FROM subscribers),
sf AS (SELECT *, monthly_charges - avg_monthly_charge AS charge_difference FROM sb),
mo AS (
  SELECT avg(tenure) AS m_tenure, CASE WHEN stddev_pop(tenure) IS NULL OR stddev_pop(tenure) = 0 THEN 1.0 ELSE stddev_pop(tenure) END AS s_tenure,
         avg(monthly_charges) AS m_monthly_charges, CASE WHEN stddev_pop(monthly_charges) IS NULL OR stddev_pop(monthly_charges) = 0 THEN 1.0 ELSE stddev_pop(monthly_charges) END AS s_monthly_charges,
         avg(total_charges) AS m_total_charges, CASE WHEN stddev_pop(total_charges) IS NULL OR stddev_pop(total_charges) = 0 THEN 1.0 ELSE stddev_pop(total_charges) END AS s_total_charges,
         avg(total_additional_services) AS m_total_additional_services, CASE WHEN stddev_pop(total_additional_services) IS NULL OR stddev_pop(total_additional_services) = 0 THEN 1.0 ELSE stddev_pop(total_additional_services) END AS s_total_additional_services,
         avg(avg_monthly_charge) AS m_avg_monthly_charge, CASE WHEN stddev_pop(avg_monthly_charge) IS NULL OR stddev_pop(avg_monthly_charge) = 0 THEN 1.0 ELSE stddev_pop(avg_monthly_charge) END AS s_avg_monthly_charge,
         avg(charge_difference) AS m_charge_difference, CASE WHEN stddev_pop(charge_difference) IS NULL OR stddev_pop(charge_difference) = 0 THEN 1.0 ELSE stddev_pop(charge_difference) END AS s_charge_difference
  FROM sf
),
nb AS (SELECT customer_id, CAST(tenure AS DOUBLE) AS tenure, monthly_charges, CASE WHEN total_charges IS NULL OR CAST(total_charges AS VARCHAR) = 'nan' THEN 0.0 ELSE total_charges END AS total_charges,
         CAST(CAST(coalesce(online_security = 'Yes', false) AS INTEGER) + CAST(coalesce(online_backup = 'Yes', false) AS INTEGER) + CAST(coalesce(device_protection = 'Yes', false) AS INTEGER) + CAST(coalesce(tech_support = 'Yes', false) AS INTEGER) + CAST(coalesce(streaming_tv = 'Yes', false) AS INTEGER) + CAST(coalesce(streaming_movies = 'Yes', false) AS INTEGER) AS DOUBLE) AS total_additional_services,
         CASE WHEN tenure IS NULL OR tenure + 1 = 0 THEN NULL ELSE (CASE WHEN total_charges IS NULL OR CAST(total_charges AS VARCHAR) = 'nan' THEN 0.0 ELSE total_charges END) / CAST(tenure + 1 AS DOUBLE) END AS avg_monthly_charge
  FROM new),
nf AS (SELECT *, monthly_charges - avg_monthly_charge AS charge_difference FROM nb)
SELECT customer_id,
       (tenure - m_tenure) / s_tenure AS tenure,
       (monthly_charges - m_monthly_charges) / s_monthly_charges AS monthly_charges,
       (total_charges - m_total_charges) / s_total_charges AS total_charges,
       (total_additional_services - m_total_additional_services) / s_total_additional_services AS total_additional_services,
       (avg_monthly_charge - m_avg_monthly_charge) / s_avg_monthly_charge AS avg_monthly_charge,
       (charge_difference - m_charge_difference) / s_charge_difference AS charge_difference
FROM nf, mo
