-- Lines and fees of each export file that the load keeps or drops as repeats.
, parsed AS (
  SELECT source_file, source_row, row_number() OVER (PARTITION BY order_id ORDER BY source_file, source_row) = 1 AS kept,
    CASE WHEN total_fee_display IS NULL OR total_fee_display IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL
         ELSE TRY_CAST(replace(trim(total_fee_display), ',', '') AS DECIMAL(38, 9)) END AS fee
  FROM ride_orders
)
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE kept) AS loaded_lines, count(*) FILTER (WHERE NOT kept) AS repeated_lines,
  CAST(coalesce(sum(fee) FILTER (WHERE kept), 0) AS DECIMAL(38, 9)) AS loaded_fee,
  CAST(coalesce(sum(fee) FILTER (WHERE NOT kept), 0) AS DECIMAL(38, 9)) AS repeated_fee,
  count(*) FILTER (WHERE kept AND fee IS NULL) AS defaulted_fees
FROM parsed GROUP BY source_file
