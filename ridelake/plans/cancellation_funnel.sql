-- Seconds from request to acceptance and cancellation of cancelled orders.
, rows AS (
  SELECT f.*, c.canceled_at,
    f.ordered_at IS NOT NULL AND (c.canceled_at IS NULL OR f.ordered_at <= c.canceled_at) AS accepted
  FROM order_fact_deduped f LEFT JOIN cancellations c ON f.order_id = c.order_id WHERE f.status = 'CANCELLED'
)
SELECT cancel_reason, cancel_by, count(DISTINCT order_id) AS canceled_orders,
  count(DISTINCT order_id) FILTER (WHERE accepted) AS accepted_orders,
  avg(epoch(ordered_at) - epoch(created_at)) FILTER (WHERE accepted) AS mean_accept_seconds,
  median(epoch(ordered_at) - epoch(created_at)) FILTER (WHERE accepted) AS median_accept_seconds,
  avg(epoch(canceled_at) - epoch(created_at)) AS mean_cancel_seconds,
  median(epoch(canceled_at) - epoch(created_at)) AS median_cancel_seconds
FROM rows GROUP BY cancel_reason, cancel_by
