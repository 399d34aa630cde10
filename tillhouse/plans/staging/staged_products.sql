-- Products without an impossible price, their texts trimmed.
SELECT product_id,
       trim(name, ' ') AS name,
       trim(category, ' ') AS category,
       trim(brand, ' ') AS brand,
       try_cast(price AS DECIMAL(10, 2)) AS price
FROM raw_products p
WHERE product_id IS NOT NULL AND coalesce(p.price, 0) BETWEEN 0 AND 99999999.99
