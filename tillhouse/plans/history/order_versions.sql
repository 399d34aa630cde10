-- Each distinct raw order with every unbroken period of its presence.
-- uses: screened_orders
WITH states AS (
    SELECT struct_pack(order_id, customer_id, order_date, status, total_amount) AS version,
           commit_ts, sum(sum(weight)) OVER timeline > 0 AS present
    FROM screened_orders
    GROUP BY version, commit_ts
    WINDOW timeline AS (PARTITION BY version ORDER BY commit_ts NULLS FIRST)
), turns AS (
    FROM states
    QUALIFY present <> lag(present, 1, false)
        OVER (PARTITION BY version ORDER BY commit_ts NULLS FIRST)
), periods AS (
    SELECT *, lead(commit_ts) OVER (PARTITION BY version ORDER BY commit_ts NULLS FIRST) AS valid_to
    FROM turns
)
SELECT unnest(version), commit_ts AS valid_from, valid_to FROM periods WHERE present
