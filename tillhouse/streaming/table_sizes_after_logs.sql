-- The size of each staging table and mart once all change logs have been applied.
-- uses: staged_customers, staged_products, merged_orders, merged_order_items, appended_web_events
-- uses: refreshed_daily_revenue, refreshed_top_products, refreshed_customer_cohorts
SELECT 'stg_customers' AS table_name, count(*) AS row_count FROM staged_customers
UNION ALL SELECT 'stg_products', count(*) FROM staged_products
UNION ALL SELECT 'stg_orders', count(*) FROM merged_orders
UNION ALL SELECT 'stg_order_items', count(*) FROM merged_order_items
UNION ALL SELECT 'stg_web_events', count(*) FROM appended_web_events
UNION ALL SELECT 'daily_revenue', count(*) FROM refreshed_daily_revenue
UNION ALL SELECT 'top_products', count(*) FROM refreshed_top_products
UNION ALL SELECT 'customer_cohorts', count(*) FROM refreshed_customer_cohorts
