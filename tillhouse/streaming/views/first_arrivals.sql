-- The first arrival of each event id.
-- uses: streamed_events
FROM streamed_events
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id
    ORDER BY batch_id, "timestamp",
             ip, referrer, device, event_type, product_id, session_id, user_id)
