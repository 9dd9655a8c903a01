-- Requests and completed trips per date and service (deduplicated fact).
SELECT CAST(created_at AS DATE) AS order_date, service_name,
  CAST(count(DISTINCT order_id) AS BIGINT) AS total_requests,
  CAST(count(DISTINCT CASE WHEN status = 'COMPLETED' THEN order_id END) AS BIGINT) AS total_completed_trips
FROM order_fact_deduped GROUP BY ALL
