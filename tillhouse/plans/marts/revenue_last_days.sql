-- The 14 latest rows of the daily revenue mart.
-- uses: daily_revenue
FROM daily_revenue ORDER BY jour DESC LIMIT 14
