-- The order rows whose amount is not the sum of their lines.
-- uses: staged_orders, staged_order_items
SELECT o.order_id, total_amount, lines.*, (total_amount - line_total)::DECIMAL(38, 2) AS difference
FROM staged_orders o, LATERAL (
    SELECT count(*) AS line_count,
           count(*) - count(quantity * unit_price) AS unpriced_lines,
           coalesce(sum(quantity * unit_price), 0) AS line_total
    FROM staged_order_items i
    WHERE i.order_id = o.order_id
) lines
WHERE total_amount <> line_total
