-- Distinct products per category, attribute and plain value.
WITH objects AS (
    FROM raw_products
    WHERE coalesce(price, 0) BETWEEN 0 AND 99999999.99
      AND json_type(if(json_valid(attributes), attributes, NULL)) = 'OBJECT'
), facets AS (
    SELECT product_id, trim(category, ' ') AS category, f.key AS attribute, f.type,
           json_extract_string(f.value, '$') AS text
    FROM objects, json_each(attributes) f
    WHERE f.type NOT IN ('NULL', 'ARRAY', 'OBJECT')
)
SELECT category, attribute,
       if(type = 'DOUBLE', rtrim(rtrim(text::DECIMAL(38, 12)::VARCHAR, '0'), '.'), text) AS value,
       count(DISTINCT product_id) AS products
FROM facets
GROUP BY ALL
