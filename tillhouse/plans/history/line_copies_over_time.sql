-- Each distinct raw order line with its copies at two moments and after the whole log.
-- uses: screened_order_items
SELECT order_id, product_id, quantity, unit_price, valid,
       sum(if(commit_ts > TIMESTAMP '2026-09-14 23:59:00', 0, weight))::BIGINT AS a_minute_ago,
       sum(if(commit_ts > TIMESTAMP '2026-09-15', 0, weight))::BIGINT AS at_present,
       sum(weight)::BIGINT AS in_the_end
FROM screened_order_items
GROUP BY ALL
