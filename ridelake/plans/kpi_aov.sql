-- Completed fees (every fan-out row) over distinct completed orders, rounded
-- half up to 9 places, per date and service.
, g AS (
  SELECT CAST(created_at AS DATE) AS order_date, service_name,
    CAST(coalesce(sum(CASE WHEN status = 'COMPLETED' THEN gmv_raw END), 0) AS DECIMAL(38, 9)) AS done_gmv,
    count(DISTINCT CASE WHEN status = 'COMPLETED' THEN order_id END) AS done
  FROM order_fact GROUP BY ALL
), s AS (
  SELECT *, CASE WHEN done > 0 THEN (CAST(done_gmv * 1000000000 AS HUGEINT) * 2 + done) // (2 * done) END AS nanos FROM g
)
SELECT order_date, service_name, CAST(CAST(nanos // 1000000000 AS VARCHAR) || '.' || lpad(CAST(nanos % 1000000000 AS VARCHAR), 9, '0') AS DECIMAL(38, 9)) AS aov_completed FROM s
