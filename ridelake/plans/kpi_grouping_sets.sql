-- KPIs per date and service with date, service and grand-total subtotals.
, r AS (SELECT *, CAST(created_at AS DATE) AS order_date FROM order_fact_deduped)
SELECT CASE grouping(order_date, service_name) WHEN 0 THEN 'date_service' WHEN 1 THEN 'date' WHEN 2 THEN 'service' ELSE 'all' END AS level,
  order_date, service_name,
  CAST(count(DISTINCT order_id) AS BIGINT) AS total_requests,
  CAST(count(DISTINCT CASE WHEN status = 'COMPLETED' THEN order_id END) AS BIGINT) AS total_completed_trips,
  CAST(count(DISTINCT CASE WHEN status = 'COMPLETED' THEN customer_phone_number END) AS BIGINT) AS unique_completed_requests,
  CAST(sum(gmv_raw) AS DECIMAL(38, 9)) AS total_gmv
FROM r GROUP BY GROUPING SETS ((order_date, service_name), (order_date), (service_name), ())
