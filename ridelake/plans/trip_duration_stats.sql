-- Completed trip durations in minutes per service.
, t AS (
  SELECT service_name, (epoch(completed_at) - epoch(created_at)) / 60.0 AS minutes
  FROM order_fact_deduped WHERE status = 'COMPLETED' AND created_at IS NOT NULL AND completed_at IS NOT NULL
)
SELECT service_name, CAST(count(*) AS BIGINT) AS trips, avg(minutes) AS mean_minutes,
  CAST(min(minutes) AS DOUBLE) AS min_minutes, quantile_cont(minutes, 0.5) AS median_minutes,
  quantile_cont(minutes, 0.9) AS p90_minutes, CAST(max(minutes) AS DOUBLE) AS max_minutes
FROM t GROUP BY 1
