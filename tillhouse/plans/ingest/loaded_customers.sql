-- The customer records of the files in which every record is fit to load.
-- uses: customer_records
SELECT * EXCLUDE (file_name, ok)
FROM customer_records
WHERE file_name NOT IN (SELECT file_name FROM customer_records WHERE NOT ok)
