-- Staged orders: raw orders with the three times parsed, nothing dropped.
SELECT order_id, sap_contract_type, sap_id, status, service_type, service_name, payment_method, pickup_city,
  store_name, pickup_address, dropoff_address,
  CASE WHEN regexp_full_match(create_time, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(create_time, '%Y-%m-%d %H:%M:%S') END AS created_at,
  CASE WHEN regexp_full_match(order_time, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(order_time, '%Y-%m-%d %H:%M:%S') END AS ordered_at,
  CASE WHEN regexp_full_match(completed_time, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(completed_time, '%Y-%m-%d %H:%M:%S') END AS completed_at,
  total_fee_display, total_pay_display
FROM raw_orders
