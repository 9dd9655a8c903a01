-- Lenient parse of the fee and paid amounts of every line.
SELECT source_file, source_row, total_fee_display AS fee_text, CASE WHEN total_fee_display IS NULL OR total_fee_display IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '<NA>', '#N/A') THEN CAST(0 AS DECIMAL(38, 9)) ELSE coalesce(TRY_CAST(replace(regexp_replace(replace(total_fee_display, ',', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '') AS DECIMAL(38, 9)), CAST(0 AS DECIMAL(38, 9))) END AS fee,
  total_pay_display AS pay_text, CASE WHEN total_pay_display IS NULL OR total_pay_display IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '<NA>', '#N/A') THEN CAST(0 AS DECIMAL(38, 9)) ELSE coalesce(TRY_CAST(replace(regexp_replace(replace(total_pay_display, ',', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',', '') AS DECIMAL(38, 9)), CAST(0 AS DECIMAL(38, 9))) END AS pay
FROM ride_orders
