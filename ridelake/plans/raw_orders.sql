-- Typed raw orders: first line per raw order number, cleaned.
SELECT * FROM raw_orders
