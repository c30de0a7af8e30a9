SELECT column_name, data_type, rows, missing, distinct_values, min_value, max_value, mean_value FROM (
SELECT 'id' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(id) AS BIGINT) AS missing,
       CAST(count(DISTINCT id) AS BIGINT) AS distinct_values,
       CAST(min(id) AS DOUBLE), CAST(max(id) AS DOUBLE), avg(CAST(id AS DOUBLE))
FROM subscribers
UNION ALL
SELECT 'customer_id' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(customer_id) AS BIGINT) AS missing,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM subscribers
UNION ALL
SELECT 'gender' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(gender) AS BIGINT) AS missing,
       CAST(count(DISTINCT gender) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM subscribers
UNION ALL
SELECT 'senior_citizen' AS column_name, 'int' AS data_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(senior_citizen) AS BIGINT) AS missing,
       CAST(count(DISTINCT senior_citizen) AS BIGINT) AS distinct_values,
       CAST(min(senior_citizen) AS DOUBLE), CAST(max(senior_citizen) AS DOUBLE), avg(CAST(senior_citizen AS DOUBLE))
FROM subscribers
UNION ALL
SELECT 'partner' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(partner) AS BIGINT) AS missing,
       CAST(count(DISTINCT partner) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM subscribers
UNION ALL
SELECT 'dependents' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(dependents) AS BIGINT) AS missing,
       CAST(count(DISTINCT dependents) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM subscribers
UNION ALL
SELECT 'tenure' AS column_name, 'int' AS data_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(tenure) AS BIGINT) AS missing,
       CAST(count(DISTINCT tenure) AS BIGINT) AS distinct_values,
       CAST(min(tenure) AS DOUBLE), CAST(max(tenure) AS DOUBLE), avg(CAST(tenure AS DOUBLE))
FROM subscribers
UNION ALL
SELECT 'contract' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(contract) AS BIGINT) AS missing,
       CAST(count(DISTINCT contract) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM subscribers
UNION ALL
SELECT 'paperless_billing' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(paperless_billing) AS BIGINT) AS missing,
       CAST(count(DISTINCT paperless_billing) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM subscribers
UNION ALL
SELECT 'payment_method' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(payment_method) AS BIGINT) AS missing,
       CAST(count(DISTINCT payment_method) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM subscribers
UNION ALL
SELECT 'phone_service' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(phone_service) AS BIGINT) AS missing,
       CAST(count(DISTINCT phone_service) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM subscribers
UNION ALL
SELECT 'multiple_lines' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(multiple_lines) AS BIGINT) AS missing,
       CAST(count(DISTINCT multiple_lines) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM subscribers
UNION ALL
SELECT 'internet_service' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(internet_service) AS BIGINT) AS missing,
       CAST(count(DISTINCT internet_service) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM subscribers
UNION ALL
SELECT 'online_security' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(online_security) AS BIGINT) AS missing,
       CAST(count(DISTINCT online_security) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM subscribers
UNION ALL
SELECT 'online_backup' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(online_backup) AS BIGINT) AS missing,
       CAST(count(DISTINCT online_backup) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM subscribers
UNION ALL
SELECT 'device_protection' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(device_protection) AS BIGINT) AS missing,
       CAST(count(DISTINCT device_protection) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM subscribers
UNION ALL
SELECT 'tech_support' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(tech_support) AS BIGINT) AS missing,
       CAST(count(DISTINCT tech_support) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM subscribers
UNION ALL
SELECT 'streaming_tv' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(streaming_tv) AS BIGINT) AS missing,
       CAST(count(DISTINCT streaming_tv) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM subscribers
UNION ALL
SELECT 'streaming_movies' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(streaming_movies) AS BIGINT) AS missing,
       CAST(count(DISTINCT streaming_movies) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM subscribers
UNION ALL
SELECT 'monthly_charges' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(CASE WHEN monthly_charges IS NULL OR CAST(monthly_charges AS VARCHAR) = 'nan' THEN NULL ELSE monthly_charges END) AS BIGINT) AS missing,
       CAST(count(DISTINCT CASE WHEN monthly_charges IS NULL OR CAST(monthly_charges AS VARCHAR) = 'nan' THEN NULL ELSE monthly_charges END) AS BIGINT) AS distinct_values,
       CAST(min(CASE WHEN monthly_charges IS NULL OR CAST(monthly_charges AS VARCHAR) = 'nan' THEN NULL ELSE monthly_charges END) AS DOUBLE), CAST(max(CASE WHEN monthly_charges IS NULL OR CAST(monthly_charges AS VARCHAR) = 'nan' THEN NULL ELSE monthly_charges END) AS DOUBLE), avg(CAST(CASE WHEN monthly_charges IS NULL OR CAST(monthly_charges AS VARCHAR) = 'nan' THEN NULL ELSE monthly_charges END AS DOUBLE))
FROM subscribers
UNION ALL
SELECT 'total_charges' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(CASE WHEN total_charges IS NULL OR CAST(total_charges AS VARCHAR) = 'nan' THEN NULL ELSE total_charges END) AS BIGINT) AS missing,
       CAST(count(DISTINCT CASE WHEN total_charges IS NULL OR CAST(total_charges AS VARCHAR) = 'nan' THEN NULL ELSE total_charges END) AS BIGINT) AS distinct_values,
       CAST(min(CASE WHEN total_charges IS NULL OR CAST(total_charges AS VARCHAR) = 'nan' THEN NULL ELSE total_charges END) AS DOUBLE), CAST(max(CASE WHEN total_charges IS NULL OR CAST(total_charges AS VARCHAR) = 'nan' THEN NULL ELSE total_charges END) AS DOUBLE), avg(CAST(CASE WHEN total_charges IS NULL OR CAST(total_charges AS VARCHAR) = 'nan' THEN NULL ELSE total_charges END AS DOUBLE))
FROM subscribers
UNION ALL
SELECT 'churn' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(churn) AS BIGINT) AS missing,
       CAST(count(DISTINCT churn) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM subscribers
UNION ALL
SELECT 'predicted_churn' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(CASE WHEN predicted_churn IS NULL OR CAST(predicted_churn AS VARCHAR) = 'nan' THEN NULL ELSE predicted_churn END) AS BIGINT) AS missing,
       CAST(count(DISTINCT CASE WHEN predicted_churn IS NULL OR CAST(predicted_churn AS VARCHAR) = 'nan' THEN NULL ELSE predicted_churn END) AS BIGINT) AS distinct_values,
       CAST(min(CASE WHEN predicted_churn IS NULL OR CAST(predicted_churn AS VARCHAR) = 'nan' THEN NULL ELSE predicted_churn END) AS DOUBLE), CAST(max(CASE WHEN predicted_churn IS NULL OR CAST(predicted_churn AS VARCHAR) = 'nan' THEN NULL ELSE predicted_churn END) AS DOUBLE), avg(CAST(CASE WHEN predicted_churn IS NULL OR CAST(predicted_churn AS VARCHAR) = 'nan' THEN NULL ELSE predicted_churn END AS DOUBLE))
FROM subscribers
UNION ALL
SELECT 'predicted_clv' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(CASE WHEN predicted_clv IS NULL OR CAST(predicted_clv AS VARCHAR) = 'nan' THEN NULL ELSE predicted_clv END) AS BIGINT) AS missing,
       CAST(count(DISTINCT CASE WHEN predicted_clv IS NULL OR CAST(predicted_clv AS VARCHAR) = 'nan' THEN NULL ELSE predicted_clv END) AS BIGINT) AS distinct_values,
       CAST(min(CASE WHEN predicted_clv IS NULL OR CAST(predicted_clv AS VARCHAR) = 'nan' THEN NULL ELSE predicted_clv END) AS DOUBLE), CAST(max(CASE WHEN predicted_clv IS NULL OR CAST(predicted_clv AS VARCHAR) = 'nan' THEN NULL ELSE predicted_clv END) AS DOUBLE), avg(CAST(CASE WHEN predicted_clv IS NULL OR CAST(predicted_clv AS VARCHAR) = 'nan' THEN NULL ELSE predicted_clv END AS DOUBLE))
FROM subscribers
UNION ALL
SELECT 'segment' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(segment) AS BIGINT) AS missing,
       CAST(count(DISTINCT segment) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM subscribers
UNION ALL
SELECT 'created_at' AS column_name, 'timestamp_ntz' AS data_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(created_at) AS BIGINT) AS missing,
       CAST(count(DISTINCT created_at) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM subscribers
) t(column_name, data_type, rows, missing, distinct_values, min_value, max_value, mean_value)
