-- The export lines matched by header name; every third file (name order) has no Store Name column.
, f AS (SELECT source_file, row_number() OVER (ORDER BY source_file) - 1 AS pos FROM (SELECT DISTINCT source_file FROM ride_orders))
SELECT order_id, sap_contract_type, sap_id, status, service_type, service_name, create_time, order_time, completed_time, pickup_city, pickup_address, dropoff_address, payment_method, total_fee_display, total_pay_display, CASE WHEN f.pos % 3 = 2 THEN NULL ELSE store_name END AS store_name, ride_orders.source_file, source_row
FROM ride_orders JOIN f USING (source_file)
