-- Attribute rows numbered within their order, best cancellation detail first.
SELECT *, CAST(row_number() OVER (PARTITION BY order_id ORDER BY cancel_reason DESC, platform DESC,
  customer_phone_number DESC, discount DESC, tip_amount DESC, cancel_key DESC, cancel_by DESC) AS BIGINT) AS rn
FROM raw_attributes
