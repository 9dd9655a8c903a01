-- Hour with the highest GMV per day (earliest on ties) and its share of the day.
, h AS (
  SELECT CAST(created_at AS DATE) AS order_date, CAST(hour(created_at) AS INTEGER) AS hour, sum(gmv_raw) AS gmv
  FROM order_fact_deduped WHERE created_at IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY order_date ORDER BY gmv DESC, hour) AS rn,
    sum(gmv) OVER (PARTITION BY order_date) AS day_gmv FROM h
)
SELECT order_date, hour AS peak_hour, CAST(gmv AS DECIMAL(38, 9)) AS peak_gmv, CAST(day_gmv AS DECIMAL(38, 9)) AS day_gmv,
  CAST(gmv AS DOUBLE) / NULLIF(CAST(day_gmv AS DOUBLE), 0) AS peak_share
FROM r WHERE rn = 1
