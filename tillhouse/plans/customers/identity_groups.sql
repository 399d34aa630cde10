-- Each account with the smallest id and the number of the accounts that it is connected to.
-- uses: staged_customers, staged_web_events
WITH RECURSIVE clues AS (
    SELECT customer_id, 'email:' || email AS clue FROM staged_customers WHERE email <> ''
    UNION
    SELECT user_id, 'session:' || session_id
    FROM staged_web_events
    WHERE session_id IS NOT NULL AND user_id IN (SELECT customer_id FROM staged_customers)
), links AS (
    SELECT DISTINCT a.customer_id AS reached, b.customer_id AS next
    FROM clues a JOIN clues b USING (clue)
), reach AS (
    SELECT DISTINCT customer_id, customer_id AS reached FROM staged_customers
    UNION
    SELECT customer_id, next FROM reach JOIN links USING (reached)
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id
