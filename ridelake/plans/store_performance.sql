-- Per merchant store over all cities: orders, completed orders, completed GMV, cancel rate.
SELECT store_name, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
  CAST(count(DISTINCT CASE WHEN status = 'COMPLETED' THEN order_id END) AS BIGINT) AS completed_orders,
  CAST(coalesce(sum(CASE WHEN status = 'COMPLETED' THEN total_fee_display END), 0) AS DECIMAL(38, 9)) AS completed_gmv,
  count(DISTINCT CASE WHEN status = 'CANCELLED' THEN order_id END) / count(DISTINCT order_id) AS cancel_rate
FROM raw_orders WHERE store_name <> '' GROUP BY ALL
