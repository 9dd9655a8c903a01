-- The export lines as text with file name and line number.
SELECT order_id, sap_contract_type, sap_id, status, service_type, service_name, create_time, order_time, completed_time, pickup_city, pickup_address, dropoff_address, payment_method, total_fee_display, total_pay_display, store_name, source_file, source_row FROM ride_orders
