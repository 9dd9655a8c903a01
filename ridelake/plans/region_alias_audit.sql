-- City spellings by accent- and case-free form, with lines kept and dropped by the region rule.
, l AS (
  SELECT pickup_city,
    coalesce(regexp_replace(lower(replace(replace(strip_accents(regexp_replace(pickup_city, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'đ', 'd'), 'Đ', 'd')), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '') AS folded_city,
    CASE WHEN pickup_city IS NOT NULL AND (contains(lower(pickup_city), 'đà nẵng') OR contains(lower(pickup_city), 'quảng nam')) THEN 1 ELSE 0 END AS kept
  FROM ride_orders
)
SELECT folded_city, CAST(count(DISTINCT pickup_city) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS lines,
  CAST(sum(kept) AS BIGINT) AS kept_lines, CAST(count(*) - sum(kept) AS BIGINT) AS dropped_lines
FROM l GROUP BY folded_city
