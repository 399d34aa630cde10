-- The acceptable events of the first load.
-- uses: screened_web_events
SELECT * EXCLUDE (batch_id, outcome)
FROM screened_web_events
WHERE outcome = 'kept' AND batch_id IS NULL
