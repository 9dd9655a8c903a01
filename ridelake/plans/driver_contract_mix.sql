-- Completed trips, active drivers and GMV per month and driver contract type,
-- with the contract type's share of the month's completed trips.
, d AS (SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS month FROM order_fact_deduped
        WHERE status = 'COMPLETED' AND created_at IS NOT NULL),
m AS (SELECT month, count(DISTINCT order_id) AS n FROM d GROUP BY month)
SELECT d.month, sap_contract_type,
  CAST(count(DISTINCT CASE WHEN sap_id <> '' THEN sap_id END) AS BIGINT) AS drivers,
  CAST(count(DISTINCT order_id) AS BIGINT) AS completed_trips,
  CAST(sum(gmv_raw) AS DECIMAL(38, 9)) AS completed_gmv,
  count(DISTINCT order_id) / any_value(m.n) AS share_of_trips
FROM d JOIN m ON d.month = m.month GROUP BY d.month, sap_contract_type
