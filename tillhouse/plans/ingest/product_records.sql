-- The landed product records, typed, and whether each is fit to load.
-- uses: json_records
WITH texts AS (
    SELECT file_name, record,
           list_transform(
               json_extract_string(record, ['product_id', 'name', 'category', 'brand', 'price']),
               lambda f: if(f IN ('NULL', 'null', ''), NULL, f)
           ) AS fields
    FROM json_records
    WHERE starts_with(file_name, 'products/')
)
SELECT file_name,
       fields[1] AS product_id,
       fields[2] AS name,
       fields[3] AS category,
       fields[4] AS brand,
       try_cast(fields[5] AS DECIMAL(38, 2)) AS price,
       nullif(json_extract(record, 'attributes')::VARCHAR, 'null') AS attributes,
       CASE WHEN json_type(record, 'tags') = 'ARRAY' THEN json_extract_string(record, '$.tags[*]')
            WHEN json_type(record, 'tags') <> 'NULL' THEN [json_extract_string(record, 'tags')]
       END AS tags,
       coalesce(length(product_id) <= 20, false)
           AND coalesce(length(name), 0) <= 50
           AND greatest(length(category), length(brand), 0) <= 30
           AND (fields[5] IS NULL) = (price IS NULL) AS ok
FROM texts
