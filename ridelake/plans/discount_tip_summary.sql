-- Promotion and tip amounts per payment method and platform.
SELECT payment_method, platform, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
  CAST(coalesce(sum(discount), 0) AS DECIMAL(38, 9)) AS discount_total,
  CAST(coalesce(sum(tip_amount), 0) AS DECIMAL(38, 9)) AS tip_total,
  CAST(coalesce(sum(CASE WHEN status = 'COMPLETED' THEN tip_amount END), 0) AS DOUBLE) / NULLIF(count(DISTINCT CASE WHEN status = 'COMPLETED' THEN order_id END), 0) AS avg_tip_completed
FROM order_fact_deduped GROUP BY ALL
