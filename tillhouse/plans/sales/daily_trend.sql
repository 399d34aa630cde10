-- Daily revenue on a gap-free calendar.
-- uses: sales
WITH calendar AS (
    SELECT unnest(generate_series(min(order_date)::DATE, max(order_date)::DATE, INTERVAL 1 DAY))
               ::DATE AS jour
    FROM sales
), daily AS (
    SELECT jour, coalesce(sum(amount), 0) AS revenue
    FROM calendar LEFT JOIN sales ON order_date::DATE = jour
    GROUP BY jour
)
SELECT jour, revenue,
       sum(revenue) OVER (ORDER BY jour ROWS 6 PRECEDING) AS revenue_7d,
       sum(revenue) OVER (PARTITION BY date_trunc('month', jour) ORDER BY jour) AS month_to_date,
       revenue - lag(revenue, 7) OVER (ORDER BY jour) AS week_change
FROM daily
