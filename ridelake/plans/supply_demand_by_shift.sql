-- Sign-ups and requests of each date and shift; a shift lasts past midnight.
, calendar AS (
  SELECT d.work_date, s.shift_code, d.work_date + to_hours(s.start_hour) AS a,
    s.end_hour - s.start_hour + CASE WHEN s.end_hour < s.start_hour THEN 24 ELSE 0 END AS hours
  FROM (
    SELECT DISTINCT CAST(created_at AS DATE) AS work_date FROM timed_orders WHERE created_at IS NOT NULL
    UNION SELECT DISTINCT CAST(created_at AS DATE) - 1 FROM timed_orders WHERE created_at IS NOT NULL
    UNION SELECT work_date FROM registrations
  ) d CROSS JOIN shifts s
), demand AS (
  SELECT c.work_date, c.shift_code, count(DISTINCT order_id) AS requests,
    count(DISTINCT CASE WHEN status = 'COMPLETED' THEN order_id END) AS completed_trips,
    count(DISTINCT CASE WHEN sap_id = '' THEN order_id END) AS requests_without_driver
  FROM calendar c JOIN timed_orders t ON t.created_at >= c.a AND t.created_at < c.a + to_hours(c.hours) GROUP BY ALL
), supply AS (SELECT work_date, shift_code, count(*) AS drivers FROM registrations GROUP BY ALL)
SELECT c.work_date, c.shift_code, coalesce(drivers, 0) AS registered_drivers,
  CAST(coalesce(drivers, 0) * hours AS BIGINT) AS supply_hours, coalesce(requests, 0) AS requests,
  coalesce(completed_trips, 0) AS completed_trips, coalesce(requests_without_driver, 0) AS requests_without_driver,
  coalesce(requests, 0) / nullif(CAST(drivers * hours AS DOUBLE), 0) AS requests_per_supply_hour
FROM calendar c
LEFT JOIN demand d ON c.work_date = d.work_date AND c.shift_code = d.shift_code
LEFT JOIN supply s ON c.work_date = s.work_date AND c.shift_code = s.shift_code
WHERE drivers IS NOT NULL OR requests IS NOT NULL
