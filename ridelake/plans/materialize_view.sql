-- Completed rows of the raw orders table.
SELECT * FROM raw_orders WHERE status = 'COMPLETED'
