-- Cancelled orders per request hour and cancelling party, share within the hour.
, c AS (SELECT *, CAST(hour(created_at) AS INTEGER) AS hour FROM order_fact_deduped WHERE status = 'CANCELLED' AND created_at IS NOT NULL),
per_hour AS (SELECT hour, count(DISTINCT order_id) AS n FROM c GROUP BY hour)
SELECT c.hour, cancel_by, CAST(count(DISTINCT order_id) AS BIGINT) AS canceled_orders,
  count(DISTINCT order_id) / any_value(per_hour.n) AS share_of_hour
FROM c JOIN per_hour ON c.hour = per_hour.hour GROUP BY c.hour, cancel_by
