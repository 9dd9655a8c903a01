-- Order fact joined to the one best attribute row of each order.
SELECT * FROM order_fact_deduped
