-- Requests per booking platform with share of all requests.
SELECT platform, CAST(count(DISTINCT order_id) AS BIGINT) AS requests,
  count(DISTINCT order_id) / (SELECT count(DISTINCT order_id) FROM order_fact_deduped) AS share
FROM order_fact_deduped GROUP BY ALL
