-- Cancelled orders per reason and party with their share of all cancellations.
, c AS (SELECT * FROM order_fact_deduped WHERE status = 'CANCELLED')
SELECT cancel_reason, cancel_by, CAST(count(DISTINCT order_id) AS BIGINT) AS canceled_orders,
  count(DISTINCT order_id) / (SELECT count(DISTINCT order_id) FROM c) AS share
FROM c GROUP BY ALL
