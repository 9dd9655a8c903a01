-- Per customer phone: requests, completed and cancelled orders, spend, services, first and last request.
SELECT customer_phone_number,
  CAST(count(DISTINCT order_id) AS BIGINT) AS requests,
  CAST(count(DISTINCT CASE WHEN status = 'COMPLETED' THEN order_id END) AS BIGINT) AS completed_trips,
  CAST(count(DISTINCT CASE WHEN status = 'CANCELLED' THEN order_id END) AS BIGINT) AS cancelled_orders,
  CAST(coalesce(sum(CASE WHEN status = 'COMPLETED' THEN gmv_raw END), 0) AS DECIMAL(38, 9)) AS completed_gmv,
  CAST(count(DISTINCT service_name) AS BIGINT) AS services,
  min(created_at) AS first_request_at, max(created_at) AS last_request_at
FROM order_fact_deduped WHERE customer_phone_number IS NOT NULL AND customer_phone_number <> '' GROUP BY ALL
