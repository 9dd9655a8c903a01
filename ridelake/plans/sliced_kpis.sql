-- Daily KPIs per service on requests made in hours 7-9 and 17-19.
SELECT CAST(created_at AS DATE) AS order_date, service_name,
  CAST(count(DISTINCT order_id) AS BIGINT) AS total_requests,
  CAST(count(DISTINCT CASE WHEN status = 'COMPLETED' THEN order_id END) AS BIGINT) AS total_completed_trips,
  count(DISTINCT CASE WHEN status = 'COMPLETED' THEN order_id END) / count(DISTINCT order_id) AS pct_orders_completed,
  count(DISTINCT CASE WHEN status = 'CANCELLED' THEN order_id END) / count(DISTINCT order_id) AS pct_orders_canceled,
  CAST(count(DISTINCT CASE WHEN status = 'COMPLETED' THEN customer_phone_number END) AS BIGINT) AS unique_completed_requests,
  CAST(sum(gmv_raw) AS DECIMAL(38, 9)) AS total_gmv
FROM order_fact_deduped
WHERE created_at IS NOT NULL AND (hour(created_at) BETWEEN 7 AND 9 OR hour(created_at) BETWEEN 17 AND 19)
GROUP BY ALL
