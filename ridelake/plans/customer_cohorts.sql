-- Customers by month of first completed order, active in each later month.
, a AS (
  SELECT DISTINCT customer_phone_number, CAST(date_trunc('month', created_at) AS DATE) AS month
  FROM order_fact_deduped
  WHERE status = 'COMPLETED' AND created_at IS NOT NULL AND customer_phone_number IS NOT NULL AND customer_phone_number <> ''
), f AS (SELECT customer_phone_number, min(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort_month,
  CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS month_offset,
  CAST(count(*) AS BIGINT) AS active_customers, CAST(any_value(s.cohort_size) AS BIGINT) AS cohort_size
FROM a JOIN f USING (customer_phone_number) JOIN s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2
