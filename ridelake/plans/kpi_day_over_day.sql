-- Daily GMV per service with previous-day GMV, change and trailing 7-day average.
, d AS (
  SELECT service_name, CAST(created_at AS DATE) AS order_date, CAST(sum(gmv_raw) AS DECIMAL(38, 9)) AS total_gmv
  FROM order_fact_deduped WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT a.service_name, a.order_date, a.total_gmv, p.total_gmv AS prev_day_gmv,
  CAST(a.total_gmv AS DOUBLE) / NULLIF(CAST(p.total_gmv AS DOUBLE), 0) - 1 AS gmv_change,
  (SELECT CAST(sum(w.total_gmv) AS DOUBLE) FROM d w WHERE w.service_name = a.service_name
     AND w.order_date BETWEEN a.order_date - 6 AND a.order_date) / 7 AS gmv_7d_avg
FROM d a LEFT JOIN d p ON p.service_name = a.service_name AND p.order_date = a.order_date - 1
