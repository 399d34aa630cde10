-- The sessions that reach each step of the path to a purchase, followed one step at a time.
-- uses: staged_web_events
WITH visits AS (
    SELECT min("timestamp")::DATE AS day, min(device) AS device,
           min("timestamp") FILTER (event_type = 'product_view') AS viewed_at,
           list("timestamp") FILTER (event_type = 'add_to_cart') AS carts,
           list("timestamp") FILTER (event_type = 'checkout') AS checkouts,
           list("timestamp") FILTER (event_type = 'purchase') AS purchases
    FROM staged_web_events
    WHERE session_id IS NOT NULL
    GROUP BY session_id
), steps AS (
    SELECT day, device, viewed_at,
           list_min(list_filter(carts, lambda t: t >= viewed_at)) AS carted_at,
           list_min(list_filter(checkouts, lambda t: t >= carted_at)) AS checked_out_at,
           list_min(list_filter(purchases, lambda t: t >= checked_out_at)) AS purchased_at
    FROM visits
)
SELECT day, device, count(*) AS sessions, count(viewed_at) AS viewed, count(carted_at) AS carted,
       count(checked_out_at) AS checked_out, count(purchased_at) AS purchased
FROM steps
GROUP BY day, device
