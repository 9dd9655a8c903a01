-- One raw attribute line per raw order number: greatest cancel reason, then latest line.
SELECT order_id, platform, customer_phone_number, discount, tip_amount, cancel_reason, cancel_key, cancel_by,
  source_file, source_row, exported_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY cancel_reason DESC NULLS LAST,
  source_file DESC, source_row DESC) AS rn FROM order_attributes)
WHERE rn = 1
