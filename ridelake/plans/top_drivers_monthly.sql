-- Ten drivers with the most completed trips per month.
, m AS (
  SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, sap_id,
    CAST(count(DISTINCT order_id) AS BIGINT) AS completed_trips, CAST(sum(gmv_raw) AS DECIMAL(38, 9)) AS completed_gmv
  FROM order_fact_deduped WHERE status = 'COMPLETED' AND sap_id <> '' AND created_at IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY completed_trips DESC, completed_gmv DESC, sap_id) AS INTEGER) AS driver_rank FROM m
)
SELECT month, driver_rank, sap_id, completed_trips, completed_gmv FROM r WHERE driver_rank <= 10
