-- Completed trips per completing driver, per date and service.
SELECT CAST(created_at AS DATE) AS order_date, service_name,
  CAST(count(DISTINCT CASE WHEN status = 'COMPLETED' THEN sap_id END) AS BIGINT) AS completing_drivers,
  count(DISTINCT CASE WHEN status = 'COMPLETED' THEN order_id END) / NULLIF(count(DISTINCT CASE WHEN status = 'COMPLETED' THEN sap_id END), 0) AS tpd_chuan_orders
FROM order_fact_deduped GROUP BY ALL
