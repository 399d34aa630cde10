-- The order item records of the files in which every record is fit to load.
-- uses: order_item_records
SELECT * EXCLUDE (file_name, ok)
FROM order_item_records
WHERE file_name NOT IN (SELECT file_name FROM order_item_records WHERE NOT ok)
