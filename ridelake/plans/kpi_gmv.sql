-- GMV per date and service with attribute fan-out and with one row per order.
, fan AS (
  SELECT CAST(created_at AS DATE) AS order_date, service_name, CAST(sum(gmv_raw) AS DECIMAL(38, 9)) AS total_gmv
  FROM order_fact GROUP BY ALL
), once AS (
  SELECT CAST(created_at AS DATE) AS order_date, service_name, CAST(sum(gmv_raw) AS DECIMAL(38, 9)) AS total_gmv_deduped
  FROM order_fact_deduped GROUP BY ALL
)
SELECT coalesce(fan.order_date, once.order_date) AS order_date,
  coalesce(fan.service_name, once.service_name) AS service_name,
  coalesce(total_gmv, 0)::DECIMAL(38, 9) AS total_gmv, coalesce(total_gmv_deduped, 0)::DECIMAL(38, 9) AS total_gmv_deduped
FROM fan FULL JOIN once
  ON fan.order_date IS NOT DISTINCT FROM once.order_date AND fan.service_name IS NOT DISTINCT FROM once.service_name
