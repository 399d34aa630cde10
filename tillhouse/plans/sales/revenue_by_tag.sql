-- Products, units and revenue per tag.
-- uses: sales
WITH tagged AS (
    SELECT DISTINCT product_id, lower(trim(unnest(tags), ' ')) AS tag
    FROM raw_products
    WHERE coalesce(price, 0) BETWEEN 0 AND 99999999.99
)
SELECT tag, count(DISTINCT product_id) AS products, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(amount), 0) AS revenue
FROM tagged LEFT JOIN sales USING (product_id)
WHERE tag <> ''
GROUP BY tag
