-- Every raw order line with every raw attribute line of the same raw order number.
SELECT o.source_file AS o_source_file, o.source_row AS o_source_row, a.source_file AS a_source_file,
  a.source_row AS a_source_row, a.platform
FROM ride_orders o LEFT JOIN order_attributes a ON o.order_id = a.order_id
