-- Staged attributes: the best attribute row per order, discount renamed, rn kept.
SELECT order_id, platform, customer_phone_number, discount AS discount_amount, tip_amount,
  cancel_reason, cancel_key, cancel_by, CAST(1 AS BIGINT) AS rn
FROM staged_attributes
