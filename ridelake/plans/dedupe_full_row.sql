-- Distinct attribute lines compared on every column but the order number and line columns.
SELECT DISTINCT platform, customer_phone_number, discount, tip_amount, cancel_reason, cancel_key, cancel_by
FROM order_attributes
