SELECT *
FROM subscribers
WHERE customer_id IN (SELECT customer_id FROM billing_transactions)
