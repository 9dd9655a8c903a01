-- GMV, discount amount (fee minus paid) and net revenue per date and service.
SELECT CAST(created_at AS DATE) AS order_date, service_name,
  CAST(sum(gmv_raw) AS DECIMAL(38, 9)) AS gmv,
  CAST(sum(gmv_raw - real_pay_raw) AS DECIMAL(38, 9)) AS discount_amount,
  CAST(coalesce(sum(CASE WHEN status = 'COMPLETED' THEN real_pay_raw END), 0) AS DECIMAL(38, 9)) AS net_revenue
FROM order_fact_deduped GROUP BY ALL
