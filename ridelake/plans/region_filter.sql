-- Export lines whose raw pickup city lies in the service region.
SELECT source_file, source_row, pickup_city FROM ride_orders
WHERE pickup_city IS NOT NULL AND (contains(lower(pickup_city), 'đà nẵng') OR contains(lower(pickup_city), 'quảng nam'))
