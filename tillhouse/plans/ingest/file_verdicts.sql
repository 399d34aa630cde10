-- For each landed file its feed, whether it loads, and the rows that it then adds.
-- uses: customer_records, order_records, order_item_records, product_records, json_records
WITH files AS (
    SELECT file_name, split_part(file_name, '/', 1) AS feed FROM landing_files
    UNION
    SELECT file_name, 'customers' FROM landing_customers
), records AS (
    SELECT file_name, ok FROM customer_records
    UNION ALL SELECT file_name, ok FROM order_records
    UNION ALL SELECT file_name, ok FROM order_item_records
    UNION ALL SELECT file_name, ok FROM product_records
    UNION ALL SELECT file_name, ok FROM json_records WHERE starts_with(file_name, 'web_events/')
)
SELECT file_name, feed,
       coalesce(bool_and(ok), true) AS loads,
       if(loads, count(ok), 0) AS rows_loaded
FROM files LEFT JOIN records USING (file_name)
GROUP BY file_name, feed
