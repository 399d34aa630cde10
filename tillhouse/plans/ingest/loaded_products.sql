-- The product records of the files in which every record is fit to load.
-- uses: product_records
SELECT * EXCLUDE (file_name, ok)
FROM product_records
WHERE file_name NOT IN (SELECT file_name FROM product_records WHERE NOT ok)
