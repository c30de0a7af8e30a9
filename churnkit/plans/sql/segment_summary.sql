SELECT segment, count(*) AS count, avg(tenure) AS avg_tenure, avg(monthly_charges) AS avg_monthly_charges
FROM subscribers
WHERE segment IS NOT NULL
GROUP BY segment
