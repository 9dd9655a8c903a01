-- Daily GMV of the deduplicated fact with its compact K/M/B label (DuckDB SQL; appended to order_fact_views.sql).
, kpi_input AS (
  SELECT *, CAST(created_at AS DATE) AS order_date, status = 'COMPLETED' AS done FROM order_fact_deduped
),
kpi_groups AS (
  SELECT order_date, pickup_city, service_name,
    count(DISTINCT order_id) AS total_requests,
    count(DISTINCT CASE WHEN done THEN order_id END) AS total_completed_trips,
    count(DISTINCT CASE WHEN status = 'CANCELLED' THEN order_id END) AS cancelled,
    count(DISTINCT CASE WHEN done THEN customer_phone_number END) AS unique_completed_requests,
    CAST(coalesce(sum(gmv_raw), 0) AS DECIMAL(38, 9)) AS total_gmv,
    count(DISTINCT CASE WHEN done THEN sap_id END) AS drivers,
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
SELECT order_date, pickup_city, service_name, total_gmv,
  CASE WHEN total_gmv IS NULL OR total_gmv = 0 THEN '0'
       WHEN total_gmv >= 1000000000 THEN regexp_replace(CAST(round(total_gmv / 1000000000, 1) AS DECIMAL(38, 1))::VARCHAR, '\.0$', '') || 'B'
       WHEN total_gmv >= 1000000 THEN regexp_replace(CAST(round(total_gmv / 1000000, 1) AS DECIMAL(38, 1))::VARCHAR, '\.0$', '') || 'M'
       WHEN total_gmv >= 1000 THEN regexp_replace(CAST(round(total_gmv / 1000, 1) AS DECIMAL(38, 1))::VARCHAR, '\.0$', '') || 'K'
       ELSE regexp_replace(regexp_replace(total_gmv::VARCHAR, '(\.\d*?)0+$', '\1'), '\.$', '') END AS gmv_label
FROM kpi_scaled
