-- Typed raw attributes: first line per raw order number, cleaned.
SELECT * FROM raw_attributes
