-- The landed order-line records, typed, and whether each is fit to load.
-- uses: csv_records
SELECT file_name,
       fields[1] AS order_id,
       fields[2] AS product_id,
       if(regexp_full_match(fields[3], '[+-]?\d+'), try_cast(fields[3] AS BIGINT), NULL)
           AS quantity,
       try_cast(fields[4] AS DECIMAL(38, 2)) AS unit_price,
       greatest(length(order_id), length(product_id), 0) <= 20
           AND (fields[3] IS NULL) = (quantity IS NULL)
           AND (fields[4] IS NULL) = (unit_price IS NULL) AS ok
FROM csv_records
WHERE starts_with(file_name, 'order_items/')
