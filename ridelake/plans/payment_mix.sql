-- Completed transactions per payment method with share and GMV.
, d AS (SELECT * FROM order_fact_deduped WHERE status = 'COMPLETED')
SELECT payment_method, CAST(count(DISTINCT order_id) AS BIGINT) AS transactions,
  count(DISTINCT order_id) / (SELECT count(DISTINCT order_id) FROM d) AS share,
  CAST(sum(gmv_raw) AS DECIMAL(38, 9)) AS gmv
FROM d GROUP BY ALL
