WITH kept AS (
  SELECT * FROM billing_transactions
  QUALIFY row_number() OVER (
    PARTITION BY invoice_id
    ORDER BY posted_at DESC NULLS LAST, billed_at DESC, amount DESC NULLS LAST, kind DESC NULLS LAST, payment_method DESC NULLS LAST, customer_id DESC) = 1
)
SELECT customer_id, CAST(date_trunc('month', billed_at) AS DATE) AS month, count(*) AS invoices,
       count(*) FILTER (WHERE kind = 'refund') AS refunds, coalesce(sum(amount), 0.0) AS net_amount
FROM kept GROUP BY ALL
