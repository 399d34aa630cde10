-- The fields of each CSV line after the header, unquoted and with null tokens replaced.
WITH lines AS (
    SELECT file_name, unnest(regexp_split_to_array(body, '\r?\n')[2:]) AS line
    FROM landing_files
    WHERE starts_with(file_name, 'orders/') OR starts_with(file_name, 'order_items/')
), unquoted AS (
    SELECT file_name,
           list_transform(
               regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
           ) AS fields
    FROM lines
    WHERE line <> ''
)
SELECT file_name, list_transform(fields, lambda f: if(f IN ('NULL', 'null', ''), NULL, f)) AS fields
FROM unquoted
