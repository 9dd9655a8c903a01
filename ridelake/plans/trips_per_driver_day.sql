-- Completed trips over active (driver, day) pairs per month and service.
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, service_name,
  CAST(count(DISTINCT order_id) AS BIGINT) AS completed_trips,
  CAST(count(DISTINCT struct_pack(d := sap_id, t := CAST(created_at AS DATE))) AS BIGINT) AS driver_days,
  count(DISTINCT order_id) / count(DISTINCT struct_pack(d := sap_id, t := CAST(created_at AS DATE))) AS trips_per_driver_day
FROM order_fact_deduped WHERE status = 'COMPLETED' AND created_at IS NOT NULL GROUP BY ALL
