SELECT customer_id, segment
FROM subscribers
WHERE segment IS NOT NULL AND customer_id IN (SELECT customer_id FROM churn_scores)
