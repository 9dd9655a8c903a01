-- Lines with a NULL order number, status, request time or city, one row per missing column.
SELECT 'order_id' AS column_name, source_file, source_row FROM ride_orders WHERE order_id IS NULL
UNION ALL SELECT 'status', source_file, source_row FROM ride_orders WHERE status IS NULL
UNION ALL SELECT 'create_time', source_file, source_row FROM ride_orders WHERE create_time IS NULL
UNION ALL SELECT 'pickup_city', source_file, source_row FROM ride_orders WHERE pickup_city IS NULL
