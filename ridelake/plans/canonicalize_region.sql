-- Cleaned pickup cities with their canonical label and line counts.
SELECT pickup_city,
  CASE WHEN contains(lower(pickup_city), 'quảng nam') THEN 'Thành Phố Đà Nẵng'
       WHEN contains(lower(pickup_city), 'đà nẵng') THEN 'Thành Phố Đà Nẵng' ELSE pickup_city END AS canonical_city,
  CAST(count(*) AS BIGINT) AS lines
FROM raw_orders GROUP BY pickup_city
