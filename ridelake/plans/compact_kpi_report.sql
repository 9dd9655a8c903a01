-- Monthly GMV and net revenue per service with compact K/M/B labels.
, m AS (
  SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, service_name,
    CAST(sum(gmv_raw) AS DECIMAL(38, 9)) AS gmv,
    CAST(coalesce(sum(CASE WHEN status = 'COMPLETED' THEN real_pay_raw END), 0) AS DECIMAL(38, 9)) AS net_revenue
  FROM order_fact_deduped WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT month, service_name, gmv,
  CASE WHEN gmv IS NULL OR gmv = 0 THEN '0'
       WHEN gmv >= 1000000000 THEN regexp_replace(CAST(round(gmv / 1000000000, 1) AS DECIMAL(38, 1))::VARCHAR, '\.0$', '') || 'B'
       WHEN gmv >= 1000000 THEN regexp_replace(CAST(round(gmv / 1000000, 1) AS DECIMAL(38, 1))::VARCHAR, '\.0$', '') || 'M'
       WHEN gmv >= 1000 THEN regexp_replace(CAST(round(gmv / 1000, 1) AS DECIMAL(38, 1))::VARCHAR, '\.0$', '') || 'K'
       ELSE regexp_replace(regexp_replace(gmv::VARCHAR, '(\.\d*?)0+$', '\1'), '\.$', '') END AS gmv_label,
  net_revenue,
  CASE WHEN net_revenue IS NULL OR net_revenue = 0 THEN '0'
       WHEN net_revenue >= 1000000000 THEN regexp_replace(CAST(round(net_revenue / 1000000000, 1) AS DECIMAL(38, 1))::VARCHAR, '\.0$', '') || 'B'
       WHEN net_revenue >= 1000000 THEN regexp_replace(CAST(round(net_revenue / 1000000, 1) AS DECIMAL(38, 1))::VARCHAR, '\.0$', '') || 'M'
       WHEN net_revenue >= 1000 THEN regexp_replace(CAST(round(net_revenue / 1000, 1) AS DECIMAL(38, 1))::VARCHAR, '\.0$', '') || 'K'
       ELSE regexp_replace(regexp_replace(net_revenue::VARCHAR, '(\.\d*?)0+$', '\1'), '\.$', '') END AS net_revenue_label
FROM m
