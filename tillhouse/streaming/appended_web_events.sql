-- The acceptable events of the first load and of all logged INSERTs.
-- uses: screened_web_events
SELECT * EXCLUDE (batch_id, outcome) FROM screened_web_events WHERE outcome = 'kept'
