-- Raw order numbers found on two or more lines.
SELECT order_id, CAST(count(*) AS BIGINT) AS lines FROM ride_orders WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) > 1
