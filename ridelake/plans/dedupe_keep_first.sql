-- First export line per raw order number in file-name then line order.
SELECT * EXCLUDE (line_rank) FROM orders_first
