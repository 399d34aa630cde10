-- Files and rows per feed after a first load.
-- uses: file_verdicts
SELECT feed,
       count(*) FILTER (loads) AS files_loaded,
       count(*) FILTER (NOT loads) AS files_rejected,
       coalesce(sum(rows_loaded), 0)::BIGINT AS row_count
FROM unnest(['customers', 'orders', 'order_items', 'products', 'web_events']) feeds (feed)
LEFT JOIN file_verdicts USING (feed)
GROUP BY feed
