-- Raw order numbers of both export tables, stacked.
SELECT order_id, 'orders' AS origin FROM ride_orders
UNION ALL
SELECT order_id, 'attributes' AS origin FROM order_attributes
