-- Each distinct raw order with its copies at four moments and after the whole log.
-- uses: screened_orders
SELECT order_id, customer_id, order_date, status, total_amount, valid,
       sum(if(commit_ts > TIMESTAMP '2026-09-11', 0, weight))::BIGINT AS four_days_ago,
       sum(if(commit_ts > TIMESTAMP '2026-09-14', 0, weight))::BIGINT AS a_day_ago,
       sum(if(commit_ts > TIMESTAMP '2026-09-14 23:59:00', 0, weight))::BIGINT AS a_minute_ago,
       sum(if(commit_ts > TIMESTAMP '2026-09-15', 0, weight))::BIGINT AS at_present,
       sum(weight)::BIGINT AS in_the_end
FROM screened_orders
GROUP BY ALL
