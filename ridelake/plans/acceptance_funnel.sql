-- Requests, accepted and completed orders per date and service, acceptance
-- rate and mean and median seconds from request to acceptance.
, r AS (SELECT *, CAST(created_at AS DATE) AS order_date, epoch(ordered_at) - epoch(created_at) AS wait FROM order_fact_deduped)
SELECT order_date, service_name,
  CAST(count(DISTINCT order_id) AS BIGINT) AS requests,
  CAST(count(DISTINCT CASE WHEN ordered_at IS NOT NULL THEN order_id END) AS BIGINT) AS accepted,
  CAST(count(DISTINCT CASE WHEN status = 'COMPLETED' THEN order_id END) AS BIGINT) AS completed,
  count(DISTINCT CASE WHEN ordered_at IS NOT NULL THEN order_id END) / count(DISTINCT order_id) AS acceptance_rate,
  avg(wait) AS mean_accept_seconds,
  quantile_cont(wait, 0.5) AS median_accept_seconds
FROM r GROUP BY ALL
