-- Per export table and text column: lines, NULL cells, blanks after cleaning, values changed by cleaning.
, cells AS (
  SELECT 'ride_orders' AS table_name, column_name, v
  FROM (SELECT order_id, sap_contract_type, sap_id, status, service_type, service_name, create_time, order_time, completed_time, pickup_city, pickup_address, dropoff_address, payment_method, total_fee_display, total_pay_display, store_name FROM ride_orders) UNPIVOT INCLUDE NULLS (v FOR column_name IN (order_id, sap_contract_type, sap_id, status, service_type, service_name, create_time, order_time, completed_time, pickup_city, pickup_address, dropoff_address, payment_method, total_fee_display, total_pay_display, store_name))
  UNION ALL
  SELECT 'order_attributes' AS table_name, column_name, v
  FROM (SELECT order_id, platform, customer_phone_number, discount, tip_amount, cancel_reason, cancel_key, cancel_by FROM order_attributes) UNPIVOT INCLUDE NULLS (v FOR column_name IN (order_id, platform, customer_phone_number, discount, tip_amount, cancel_reason, cancel_key, cancel_by))
), cleaned AS (SELECT table_name, column_name, v, CASE WHEN v IS NULL OR v IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '<NA>', '#N/A') THEN '' WHEN regexp_replace(regexp_replace(v, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\.0$', '') IN ('nan', 'None', '<NA>') THEN '' ELSE regexp_replace(regexp_replace(regexp_replace(v, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\.0$', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS c FROM cells)
SELECT table_name, column_name, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_cells,
  CAST(count(*) FILTER (WHERE c = '') AS BIGINT) AS blank_after_clean,
  CAST(count(*) FILTER (WHERE v IS NOT NULL AND c <> v) AS BIGINT) AS changed_by_clean
FROM cleaned GROUP BY table_name, column_name
