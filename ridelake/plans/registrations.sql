-- Usable sign-ups, one per driver, date and shift.
SELECT sap_id, work_date, shift_code, shift_start, shift_end FROM registrations
