-- Per driver and day: assigned, completed and cancelled orders, completed GMV, first and last request.
SELECT sap_id, CAST(created_at AS DATE) AS order_date,
  CAST(count(DISTINCT order_id) AS BIGINT) AS assigned_orders,
  CAST(count(DISTINCT CASE WHEN status = 'COMPLETED' THEN order_id END) AS BIGINT) AS completed_trips,
  CAST(count(DISTINCT CASE WHEN status = 'CANCELLED' THEN order_id END) AS BIGINT) AS cancelled_orders,
  CAST(coalesce(sum(CASE WHEN status = 'COMPLETED' THEN gmv_raw END), 0) AS DECIMAL(38, 9)) AS completed_gmv,
  min(created_at) AS first_request_at, max(created_at) AS last_request_at
FROM order_fact_deduped WHERE sap_id <> '' AND created_at IS NOT NULL GROUP BY ALL
