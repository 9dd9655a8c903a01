-- Requests, completed trips and GMV per ISO weekday and hour of the request.
SELECT CAST(isodow(created_at) AS INTEGER) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour,
  CAST(count(DISTINCT order_id) AS BIGINT) AS requests,
  CAST(count(DISTINCT CASE WHEN status = 'COMPLETED' THEN order_id END) AS BIGINT) AS completed_trips,
  CAST(sum(gmv_raw) AS DECIMAL(38, 9)) AS gmv
FROM order_fact_deduped WHERE created_at IS NOT NULL GROUP BY ALL
