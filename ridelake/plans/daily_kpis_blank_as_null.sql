-- Daily KPIs per order date, city and service over the order fact, blank
-- phones and blank driver ids not counted (DuckDB SQL; appended to order_fact_views.sql).
, kpi_input AS (
  SELECT *, CAST(created_at AS DATE) AS order_date, status = 'COMPLETED' AS done FROM order_fact
),
kpi_groups AS (
  SELECT order_date, pickup_city, service_name,
    count(DISTINCT order_id) AS total_requests,
    count(DISTINCT CASE WHEN done THEN order_id END) AS total_completed_trips,
    count(DISTINCT CASE WHEN status = 'CANCELLED' THEN order_id END) AS cancelled,
    count(DISTINCT CASE WHEN done AND customer_phone_number <> '' THEN customer_phone_number END) AS unique_completed_requests,
    CAST(coalesce(sum(gmv_raw), 0) AS DECIMAL(38, 9)) AS total_gmv,
    count(DISTINCT CASE WHEN done AND sap_id <> '' THEN sap_id END) AS drivers,
    CAST(coalesce(sum(CASE WHEN done THEN gmv_raw END), 0) AS DECIMAL(38, 9)) AS done_gmv
  FROM kpi_input
  GROUP BY order_date, pickup_city, service_name
),
kpi_scaled AS (
  SELECT *,
    CASE WHEN total_completed_trips > 0 THEN
      (CAST(done_gmv * 1000000000 AS HUGEINT) * 2 + total_completed_trips) // (2 * total_completed_trips)
    END AS aov_nanos
  FROM kpi_groups
)
SELECT order_date, pickup_city, service_name,
  CAST(total_requests AS BIGINT) AS total_requests,
  CAST(total_completed_trips AS BIGINT) AS total_completed_trips,
  total_completed_trips / NULLIF(total_requests, 0) AS pct_orders_completed,
  cancelled / NULLIF(total_requests, 0) AS pct_orders_canceled,
  CAST(unique_completed_requests AS BIGINT) AS unique_completed_requests,
  total_gmv,
  total_completed_trips / NULLIF(drivers, 0) AS tpd_chuan_orders,
  CAST(CAST(aov_nanos // 1000000000 AS VARCHAR) || '.' || lpad(CAST(aov_nanos % 1000000000 AS VARCHAR), 9, '0') AS DECIMAL(38, 9)) AS aov_completed
FROM kpi_scaled
