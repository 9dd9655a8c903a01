-- Distinct customers (phones) with a completed order per date and service.
SELECT CAST(created_at AS DATE) AS order_date, service_name,
  CAST(count(DISTINCT CASE WHEN status = 'COMPLETED' THEN customer_phone_number END) AS BIGINT) AS unique_completed_requests
FROM order_fact_deduped GROUP BY ALL
