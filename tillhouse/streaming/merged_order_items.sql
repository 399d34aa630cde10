-- Staging order lines after the last batch.
-- uses: merged_order_items_by_batch
SELECT * EXCLUDE (step, batch_id)
FROM merged_order_items_by_batch
QUALIFY step = max(step) OVER ()
