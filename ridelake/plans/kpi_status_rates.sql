-- Completed and cancelled shares of requests per date and service.
SELECT CAST(created_at AS DATE) AS order_date, service_name,
  count(DISTINCT CASE WHEN status = 'COMPLETED' THEN order_id END) / count(DISTINCT order_id) AS pct_orders_completed,
  count(DISTINCT CASE WHEN status = 'CANCELLED' THEN order_id END) / count(DISTINCT order_id) AS pct_orders_canceled
FROM order_fact_deduped GROUP BY ALL
