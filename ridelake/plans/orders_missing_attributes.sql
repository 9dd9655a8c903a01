-- In-region orders without any attribute row.
SELECT order_id, service_name, status, created_at FROM region_orders
WHERE order_id NOT IN (SELECT order_id FROM raw_attributes)
