-- Staging orders after the last batch.
-- uses: merged_orders_by_batch
SELECT * EXCLUDE (step, batch_id)
FROM merged_orders_by_batch
QUALIFY step = max(step) OVER ()
