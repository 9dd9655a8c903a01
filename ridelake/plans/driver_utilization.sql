-- Time on trips within registered shifts, overlapping trips merged in order.
, parts AS (
  SELECT r.sap_id, r.shift_code, r.shift_start, epoch(greatest(t.ordered_at, r.shift_start)) AS a, epoch(least(t.completed_at, r.shift_end)) AS b
  FROM registrations r JOIN timed_orders t
    ON r.sap_id = t.sap_id AND t.ordered_at < r.shift_end AND t.completed_at > r.shift_start AND t.completed_at > t.ordered_at
), merged AS (
  SELECT sap_id, shift_code, greatest(0, b - greatest(a, coalesce(max(b) OVER (
    PARTITION BY sap_id, shift_start ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS seconds
  FROM parts
), active AS (SELECT sap_id, shift_code, sum(seconds) AS seconds FROM merged GROUP BY ALL
), supply AS (
  SELECT sap_id, shift_code, count(*) AS registered_shifts, sum(epoch(shift_end) - epoch(shift_start)) AS shift_seconds
  FROM registrations GROUP BY ALL
)
SELECT s.sap_id, s.shift_code, registered_shifts, CAST(shift_seconds AS BIGINT) AS shift_seconds,
  CAST(coalesce(a.seconds, 0) AS BIGINT) AS active_seconds,
  coalesce(a.seconds, 0) / nullif(shift_seconds, 0) AS utilization
FROM supply s LEFT JOIN active a ON s.sap_id = a.sap_id AND s.shift_code = a.shift_code
