-- The landed order records, typed, and whether each is fit to load.
-- uses: csv_records
SELECT file_name,
       fields[1] AS order_id,
       fields[2] AS customer_id,
       try_cast(fields[3] AS TIMESTAMP) AS order_date,
       fields[4] AS status,
       try_cast(fields[5] AS DECIMAL(38, 2)) AS total_amount,
       order_id IS NOT NULL
           AND greatest(length(order_id), length(customer_id), length(status), 0) <= 20
           AND (fields[3] IS NULL) = (order_date IS NULL)
           AND (fields[5] IS NULL) = (total_amount IS NULL) AS ok
FROM csv_records
WHERE starts_with(file_name, 'orders/')
