-- The ten leading rows of the top products mart.
-- uses: top_products
FROM top_products
ORDER BY total_price DESC NULLS FIRST, product_id NULLS FIRST, product_name NULLS FIRST
LIMIT 10
