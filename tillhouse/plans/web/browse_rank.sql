-- Twenty PageRank iterations over the steps from one viewed product to the next.
-- uses: staged_web_events
WITH RECURSIVE views AS (
    SELECT product_id,
           lag(product_id) OVER (PARTITION BY session_id ORDER BY "timestamp", event_id, product_id)
               AS previous
    FROM staged_web_events
    WHERE event_type = 'product_view' AND session_id IS NOT NULL AND product_id IS NOT NULL
), links AS (
    SELECT previous, product_id, count(*) / sum(count(*)) OVER (PARTITION BY previous) AS share
    FROM views
    WHERE previous <> product_id
    GROUP BY previous, product_id
), scores AS (
    SELECT 0 AS iteration, product_id, count(*) OVER () AS n, 1 / n AS score
    FROM (SELECT DISTINCT product_id FROM views)
    UNION ALL
    SELECT iteration + 1, product_id, n,
           0.15 / n + 0.85 * (
               coalesce(received, 0)
               + sum(if(product_id IN (SELECT previous FROM links), 0, score)) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT l.product_id, sum(share * score) AS received
        FROM links l JOIN scores s ON s.product_id = l.previous
        GROUP BY l.product_id
    ) USING (product_id)
    WHERE iteration < 20
)
SELECT product_id, score FROM scores WHERE iteration = 20
