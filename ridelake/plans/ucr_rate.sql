-- Completed over requesting customers, with the cancel rate, per date and service.
SELECT CAST(created_at AS DATE) AS order_date, service_name,
  CAST(count(DISTINCT CASE WHEN status = 'COMPLETED' THEN customer_phone_number END) AS BIGINT) AS completed_customers,
  CAST(count(DISTINCT customer_phone_number) AS BIGINT) AS requesting_customers,
  count(DISTINCT CASE WHEN status = 'COMPLETED' THEN customer_phone_number END) / NULLIF(count(DISTINCT customer_phone_number), 0) AS ucr_rate,
  count(DISTINCT CASE WHEN status = 'CANCELLED' THEN order_id END) / count(DISTINCT order_id) AS pct_orders_canceled
FROM order_fact_deduped GROUP BY ALL
