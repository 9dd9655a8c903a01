-- Driver work sessions: a new session starts after more than 60 minutes without a request.
, r AS (SELECT sap_id, order_id, status, created_at FROM order_fact_deduped WHERE sap_id <> '' AND created_at IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(created_at) OVER w IS NULL OR epoch(created_at) - epoch(lag(created_at) OVER w) > 3600 THEN 1 ELSE 0 END AS starts
  FROM r WINDOW w AS (PARTITION BY sap_id ORDER BY created_at)
),
n AS (SELECT *, sum(starts) OVER (PARTITION BY sap_id ORDER BY created_at, starts DESC ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT sap_id, min(created_at) AS session_start, max(created_at) AS session_end, CAST(count(*) AS BIGINT) AS orders,
  CAST(count(DISTINCT CASE WHEN status = 'COMPLETED' THEN order_id END) AS BIGINT) AS completed_trips
FROM n GROUP BY sap_id, session
