-- Every breakdown of the dashboard, one row per report and value.
, rows AS (
  SELECT 'hour' AS report, CAST(hour(created_at) AS VARCHAR) AS value, order_id, status, gmv_raw, real_pay_raw FROM order_fact_deduped
  UNION ALL
  SELECT 'shift', s.shift_code, order_id, status, gmv_raw, real_pay_raw FROM order_fact_deduped LEFT JOIN shifts s
    ON CASE WHEN end_hour >= start_hour THEN hour(created_at) >= start_hour AND hour(created_at) < end_hour
            ELSE hour(created_at) >= start_hour OR hour(created_at) < end_hour END
  UNION ALL
  SELECT 'service_name' AS report, service_name AS value, order_id, status, gmv_raw, real_pay_raw FROM order_fact_deduped
  UNION ALL
  SELECT 'payment_method' AS report, payment_method AS value, order_id, status, gmv_raw, real_pay_raw FROM order_fact_deduped
  UNION ALL
  SELECT 'platform' AS report, platform AS value, order_id, status, gmv_raw, real_pay_raw FROM order_fact_deduped
  UNION ALL
  SELECT 'cancel_reason' AS report, cancel_reason AS value, order_id, status, gmv_raw, real_pay_raw FROM order_fact_deduped
)
SELECT report, value, count(DISTINCT order_id) AS requests,
  count(DISTINCT order_id) FILTER (WHERE status = 'COMPLETED') AS completed_trips,
  count(DISTINCT order_id) FILTER (WHERE status = 'CANCELLED') AS canceled_orders,
  CAST(sum(gmv_raw) AS DECIMAL(38, 9)) AS gmv,
  CAST(coalesce(sum(real_pay_raw) FILTER (WHERE status = 'COMPLETED'), 0) AS DECIMAL(38, 9)) AS net_revenue
FROM rows GROUP BY report, value
