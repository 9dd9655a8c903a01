-- Customers with another order within seven days of their first.
, done AS (
  SELECT customer_phone_number AS phone, order_id, created_at, platform
  FROM order_fact_deduped WHERE status = 'COMPLETED' AND created_at IS NOT NULL AND customer_phone_number <> ''
), firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY phone ORDER BY created_at, order_id, platform) AS place FROM done) WHERE place = 1
), judged AS (
  SELECT f.platform, EXISTS (
    SELECT 1 FROM done d WHERE d.phone = f.phone AND d.order_id <> f.order_id AND d.created_at <= f.created_at + INTERVAL 7 DAY) AS again
  FROM firsts f
)
SELECT platform, count(*) AS customers, count(*) FILTER (WHERE again) AS repeat_customers,
  count(*) FILTER (WHERE again) / CAST(count(*) AS DOUBLE) AS repeat_rate
FROM judged GROUP BY platform
