-- Payment methods of each completed order of a customer and of the next one.
, steps AS (
  SELECT customer_phone_number AS phone, payment_method AS from_method,
    lead(payment_method) OVER (PARTITION BY customer_phone_number ORDER BY created_at, order_id, payment_method) AS to_method
  FROM order_fact_deduped WHERE status = 'COMPLETED' AND created_at IS NOT NULL AND customer_phone_number <> ''
)
SELECT from_method, to_method, count(*) AS steps, count(DISTINCT phone) AS customers,
  count(*) / CAST(sum(count(*)) OVER (PARTITION BY from_method) AS DOUBLE) AS share
FROM steps WHERE to_method IS NOT NULL GROUP BY from_method, to_method
