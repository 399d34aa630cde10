-- The mean order amount, worked out in whole millionths because DuckDB divides in doubles.
-- uses: staged_orders
SELECT ((2 * (sum(total_amount) * 1000000)::HUGEINT + count(total_amount))
        // (2 * count(total_amount)) * 0.000001)::DECIMAL(14, 6) AS acg_cart
FROM staged_orders
