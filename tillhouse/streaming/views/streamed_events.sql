-- The acceptable events among the logged INSERTs.
-- uses: screened_web_events
SELECT * EXCLUDE (outcome) FROM screened_web_events WHERE outcome = 'kept' AND batch_id IS NOT NULL
