WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY invoice_id
           ORDER BY posted_at DESC NULLS LAST, billed_at DESC, amount DESC NULLS LAST, kind DESC NULLS LAST,
                    payment_method DESC NULLS LAST, customer_id DESC) AS rn,
         count(*) OVER (PARTITION BY invoice_id) AS copies
  FROM billing_transactions
)
SELECT invoice_id, customer_id, billed_at, posted_at, amount, kind, payment_method, CAST(copies AS BIGINT) AS copies
FROM ranked WHERE rn = 1
