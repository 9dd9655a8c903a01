-- The deduplicated order fact with its order date.
SELECT *, CAST(created_at AS DATE) AS order_date FROM order_fact_deduped
