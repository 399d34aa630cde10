-- Per declared key: rows with a null in it, repeated or unmatched values, and the rows having them.
WITH checked AS (
    SELECT 'customers_pk' AS check_name, [customer_id] AS value, NULL::BOOLEAN AS known
    FROM raw_customers
    UNION ALL SELECT 'products_pk', [product_id], NULL FROM raw_products
    UNION ALL SELECT 'orders_pk', [order_id], NULL FROM raw_orders
    UNION ALL SELECT 'order_items_pk', [order_id, product_id], NULL FROM raw_order_items
    UNION ALL
    SELECT 'orders_customer_fk', [customer_id],
           customer_id IN (SELECT customer_id FROM raw_customers)
    FROM raw_orders
    UNION ALL
    SELECT 'order_items_order_fk', [order_id], order_id IN (SELECT order_id FROM raw_orders)
    FROM raw_order_items
    UNION ALL
    SELECT 'order_items_product_fk', [product_id],
           product_id IN (SELECT product_id FROM raw_products)
    FROM raw_order_items
), counted AS (
    SELECT check_name, count(*) AS n, list_count(value) < len(value) AS has_null,
           NOT has_null AND coalesce(NOT known, n > 1) AS bad
    FROM checked
    GROUP BY check_name, value, known
)
SELECT check_name,
       coalesce(sum(n) FILTER (has_null), 0)::BIGINT AS null_rows,
       count(*) FILTER (bad) AS bad_keys,
       coalesce(sum(n) FILTER (bad), 0)::BIGINT AS bad_rows
FROM unnest(['customers_pk', 'products_pk', 'orders_pk', 'order_items_pk', 'orders_customer_fk',
             'order_items_order_fk', 'order_items_product_fk']) checks (check_name)
LEFT JOIN counted USING (check_name)
GROUP BY check_name
