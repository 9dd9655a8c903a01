-- Weekly (Monday-start) and monthly KPIs per service.
, p AS (
  SELECT 'week' AS period_kind, CAST(date_trunc('week', created_at) AS DATE) AS period_start, * FROM order_fact_deduped WHERE created_at IS NOT NULL
  UNION ALL
  SELECT 'month' AS period_kind, CAST(date_trunc('month', created_at) AS DATE) AS period_start, * FROM order_fact_deduped WHERE created_at IS NOT NULL
)
SELECT period_kind, period_start, service_name,
  CAST(count(DISTINCT order_id) AS BIGINT) AS total_requests,
  CAST(count(DISTINCT CASE WHEN status = 'COMPLETED' THEN order_id END) AS BIGINT) AS total_completed_trips,
  CAST(count(DISTINCT CASE WHEN status = 'COMPLETED' THEN customer_phone_number END) AS BIGINT) AS unique_completed_requests,
  CAST(sum(gmv_raw) AS DECIMAL(38, 9)) AS total_gmv,
  count(DISTINCT CASE WHEN status = 'COMPLETED' THEN order_id END) / count(DISTINCT order_id) AS pct_orders_completed
FROM p GROUP BY ALL
