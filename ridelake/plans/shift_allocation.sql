-- Requests, completed trips, active drivers and GMV per shift of the day.
, rows AS (
  SELECT f.*, s.shift_code FROM order_fact_deduped f JOIN shifts s
    ON CASE WHEN s.end_hour >= s.start_hour THEN hour(f.created_at) >= s.start_hour AND hour(f.created_at) < s.end_hour
            ELSE hour(f.created_at) >= s.start_hour OR hour(f.created_at) < s.end_hour END
  WHERE f.created_at IS NOT NULL
), agg AS (
  SELECT shift_code, count(DISTINCT order_id) AS requests,
    count(DISTINCT CASE WHEN status = 'COMPLETED' THEN order_id END) AS completed_trips,
    count(DISTINCT CASE WHEN status = 'COMPLETED' AND sap_id <> '' THEN sap_id END) AS active_drivers,
    sum(gmv_raw) AS gmv
  FROM rows GROUP BY shift_code
)
SELECT s.shift_code, s.shift_name, CAST(coalesce(requests, 0) AS BIGINT) AS requests,
  CAST(coalesce(completed_trips, 0) AS BIGINT) AS completed_trips,
  CAST(coalesce(active_drivers, 0) AS BIGINT) AS active_drivers,
  CAST(coalesce(gmv, 0) AS DECIMAL(38, 9)) AS gmv
FROM shifts s LEFT JOIN agg ON s.shift_code = agg.shift_code
