-- Fees of at least 20 times, or at most a twentieth of, their service's median.
, fees AS (
  SELECT order_id, service_name, total_fee_display,
    row_number() OVER (PARTITION BY service_name ORDER BY total_fee_display) AS place, count(*) OVER (PARTITION BY service_name) AS n
  FROM raw_orders WHERE total_fee_display > 0
), medians AS (
  SELECT service_name, CAST(min(total_fee_display) + (max(total_fee_display) - min(total_fee_display)) / 2 AS DECIMAL(38, 9)) AS median_fee
  FROM fees WHERE place IN ((n + 1) // 2, n // 2 + 1) GROUP BY service_name
)
SELECT order_id, f.service_name, total_fee_display, median_fee,
  CASE WHEN total_fee_display >= 20 * median_fee THEN 'too_large' ELSE 'too_small' END AS problem
FROM fees f JOIN medians m ON f.service_name = m.service_name
WHERE total_fee_display >= 20 * median_fee OR 20 * total_fee_display <= median_fee
