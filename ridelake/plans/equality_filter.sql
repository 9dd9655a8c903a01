-- Export lines whose raw status is exactly COMPLETED.
SELECT source_file, source_row, status FROM ride_orders WHERE status = 'COMPLETED'
