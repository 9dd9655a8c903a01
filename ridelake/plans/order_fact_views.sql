-- Shared definitions, in DuckDB SQL, of the cleaned raw tables and the order
-- fact, used to check the Spark jobs on the landed export tables
-- (ride_orders, order_attributes, order_cancellations, shift_registrations, shifts). A query file appends its own
-- SELECT to this WITH list.
WITH
orders_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY source_file, source_row) AS line_rank
    FROM ride_orders
  ) WHERE line_rank = 1
),
attributes_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY source_file, source_row) AS line_rank
    FROM order_attributes
  ) WHERE line_rank = 1
),
orders_cleaned_text AS (
  SELECT
    CASE
      WHEN COLUMNS('^(order_id|sap_contract_type|sap_id|status|service_type|service_name|create_time|order_time|completed_time|pickup_city|pickup_address|dropoff_address|payment_method|store_name)$') IS NULL
        OR COLUMNS('^(order_id|sap_contract_type|sap_id|status|service_type|service_name|create_time|order_time|completed_time|pickup_city|pickup_address|dropoff_address|payment_method|store_name)$') IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '<NA>', '#N/A') THEN ''
      WHEN regexp_replace(regexp_replace(COLUMNS('^(order_id|sap_contract_type|sap_id|status|service_type|service_name|create_time|order_time|completed_time|pickup_city|pickup_address|dropoff_address|payment_method|store_name)$'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\.0$', '') IN ('nan', 'None', '<NA>') THEN ''
      ELSE regexp_replace(regexp_replace(regexp_replace(COLUMNS('^(order_id|sap_contract_type|sap_id|status|service_type|service_name|create_time|order_time|completed_time|pickup_city|pickup_address|dropoff_address|payment_method|store_name)$'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\.0$', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
    END,
    CASE
      WHEN COLUMNS('^(total_fee_display|total_pay_display)$') IS NULL
        OR COLUMNS('^(total_fee_display|total_pay_display)$') IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '<NA>', '#N/A') THEN CAST(0 AS DECIMAL(38, 9))
      ELSE coalesce(TRY_CAST(replace(regexp_replace(replace(COLUMNS('^(total_fee_display|total_pay_display)$'), ',', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '') AS DECIMAL(38, 9)), CAST(0 AS DECIMAL(38, 9)))
    END
  FROM orders_first
),
raw_orders AS (
  SELECT order_id, sap_contract_type, sap_id, status, service_type, service_name,
         create_time, order_time, completed_time, pickup_city, pickup_address,
         dropoff_address, payment_method, total_fee_display, total_pay_display, store_name
  FROM orders_cleaned_text
),
attributes_cleaned_text AS (
  SELECT
    CASE
      WHEN COLUMNS('^(order_id|platform|customer_phone_number|cancel_reason|cancel_key|cancel_by)$') IS NULL
        OR COLUMNS('^(order_id|platform|customer_phone_number|cancel_reason|cancel_key|cancel_by)$') IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '<NA>', '#N/A') THEN ''
      WHEN regexp_replace(regexp_replace(COLUMNS('^(order_id|platform|customer_phone_number|cancel_reason|cancel_key|cancel_by)$'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\.0$', '') IN ('nan', 'None', '<NA>') THEN ''
      ELSE regexp_replace(regexp_replace(regexp_replace(COLUMNS('^(order_id|platform|customer_phone_number|cancel_reason|cancel_key|cancel_by)$'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\.0$', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
    END,
    CASE
      WHEN COLUMNS('^(discount|tip_amount)$') IS NULL
        OR COLUMNS('^(discount|tip_amount)$') IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '<NA>', '#N/A') THEN CAST(0 AS DECIMAL(38, 9))
      ELSE coalesce(TRY_CAST(replace(regexp_replace(replace(COLUMNS('^(discount|tip_amount)$'), ',', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '') AS DECIMAL(38, 9)), CAST(0 AS DECIMAL(38, 9)))
    END
  FROM attributes_first
),
raw_attributes AS (
  SELECT order_id, platform, customer_phone_number, discount, tip_amount,
         cancel_reason, cancel_key, cancel_by
  FROM attributes_cleaned_text
),
staged_attributes AS (
  SELECT * EXCLUDE (rank_in_order) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY cancel_reason DESC, platform DESC, customer_phone_number DESC, discount DESC,
               tip_amount DESC, cancel_key DESC, cancel_by DESC) AS rank_in_order
    FROM raw_attributes
  ) WHERE rank_in_order = 1
),
region_orders AS (
  SELECT *,
    CASE WHEN regexp_full_match(create_time, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
         THEN try_strptime(create_time, '%Y-%m-%d %H:%M:%S') END AS created_at,
    CASE WHEN regexp_full_match(order_time, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
         THEN try_strptime(order_time, '%Y-%m-%d %H:%M:%S') END AS ordered_at,
    CASE WHEN regexp_full_match(completed_time, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
         THEN try_strptime(completed_time, '%Y-%m-%d %H:%M:%S') END AS completed_at
  FROM raw_orders
  WHERE pickup_city IS NOT NULL
    AND (contains(lower(pickup_city), 'đà nẵng') OR contains(lower(pickup_city), 'quảng nam'))
),
order_fact AS (
  SELECT o.order_id, o.sap_contract_type, o.sap_id, o.status, o.service_type, o.service_name,
         o.payment_method, 'Thành Phố Đà Nẵng' AS pickup_city, o.pickup_address, o.dropoff_address,
         o.created_at, o.ordered_at, o.completed_at,
         o.total_fee_display AS gmv_raw, o.total_pay_display AS real_pay_raw,
         a.platform, a.discount, a.tip_amount, a.cancel_key, a.cancel_by, a.cancel_reason,
         a.customer_phone_number
  FROM region_orders o LEFT JOIN raw_attributes a ON o.order_id = a.order_id
),
order_fact_deduped AS (
  SELECT o.order_id, o.sap_contract_type, o.sap_id, o.status, o.service_type, o.service_name,
         o.payment_method, 'Thành Phố Đà Nẵng' AS pickup_city, o.pickup_address, o.dropoff_address,
         o.created_at, o.ordered_at, o.completed_at,
         o.total_fee_display AS gmv_raw, o.total_pay_display AS real_pay_raw,
         a.platform, a.discount, a.tip_amount, a.cancel_key, a.cancel_by, a.cancel_reason,
         a.customer_phone_number
  FROM region_orders o LEFT JOIN staged_attributes a ON o.order_id = a.order_id
),
registrations AS (
  SELECT DISTINCT r.sap_id, CAST(r.work_date AS DATE) AS work_date, r.shift_code,
         r.work_date + to_hours(s.start_hour) AS shift_start,
         r.work_date + to_hours(s.end_hour + CASE WHEN s.end_hour < s.start_hour THEN 24 ELSE 0 END) AS shift_end
  FROM (
    SELECT CASE WHEN sap_id IS NULL OR sap_id IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '<NA>', '#N/A') OR regexp_replace(regexp_replace(sap_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\.0$', '') IN ('nan', 'None', '<NA>') THEN '' ELSE regexp_replace(regexp_replace(regexp_replace(sap_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\.0$', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS sap_id,
           CASE WHEN shift_code IS NULL OR shift_code IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '<NA>', '#N/A') OR regexp_replace(regexp_replace(shift_code, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\.0$', '') IN ('nan', 'None', '<NA>') THEN '' ELSE regexp_replace(regexp_replace(regexp_replace(shift_code, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\.0$', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS shift_code,
           CASE WHEN regexp_full_match(CASE WHEN work_date IS NULL OR work_date IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '<NA>', '#N/A') OR regexp_replace(regexp_replace(work_date, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\.0$', '') IN ('nan', 'None', '<NA>') THEN '' ELSE regexp_replace(regexp_replace(regexp_replace(work_date, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\.0$', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END, '\d{4}-\d{1,2}-\d{1,2}')
                THEN try_strptime(CASE WHEN work_date IS NULL OR work_date IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '<NA>', '#N/A') OR regexp_replace(regexp_replace(work_date, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\.0$', '') IN ('nan', 'None', '<NA>') THEN '' ELSE regexp_replace(regexp_replace(regexp_replace(work_date, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\.0$', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END, '%Y-%m-%d') END AS work_date
    FROM shift_registrations
  ) r JOIN shifts s ON r.shift_code = s.shift_code
  WHERE r.sap_id <> '' AND r.work_date IS NOT NULL
),
timed_orders AS (
  SELECT *,
    CASE WHEN regexp_full_match(create_time, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
         THEN try_strptime(create_time, '%Y-%m-%d %H:%M:%S') END AS created_at,
    CASE WHEN regexp_full_match(order_time, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
         THEN try_strptime(order_time, '%Y-%m-%d %H:%M:%S') END AS ordered_at,
    CASE WHEN regexp_full_match(completed_time, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
         THEN try_strptime(completed_time, '%Y-%m-%d %H:%M:%S') END AS completed_at
  FROM raw_orders
),
cancellations AS (
  SELECT order_id, min(canceled_at) AS canceled_at FROM (
    SELECT CASE WHEN order_id IS NULL OR order_id IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '<NA>', '#N/A') OR regexp_replace(regexp_replace(order_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\.0$', '') IN ('nan', 'None', '<NA>') THEN '' ELSE regexp_replace(regexp_replace(regexp_replace(order_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\.0$', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS order_id,
           CASE WHEN regexp_full_match(CASE WHEN cancel_time IS NULL OR cancel_time IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '<NA>', '#N/A') OR regexp_replace(regexp_replace(cancel_time, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\.0$', '') IN ('nan', 'None', '<NA>') THEN '' ELSE regexp_replace(regexp_replace(regexp_replace(cancel_time, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\.0$', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
                THEN try_strptime(CASE WHEN cancel_time IS NULL OR cancel_time IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '<NA>', '#N/A') OR regexp_replace(regexp_replace(cancel_time, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\.0$', '') IN ('nan', 'None', '<NA>') THEN '' ELSE regexp_replace(regexp_replace(regexp_replace(cancel_time, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\.0$', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END, '%Y-%m-%d %H:%M:%S') END AS canceled_at
    FROM order_cancellations
  ) WHERE order_id <> '' GROUP BY order_id
)
