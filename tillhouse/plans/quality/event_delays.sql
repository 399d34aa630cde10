-- The logged events of each batch by the number of calendar days that they came late.
-- uses: screened_web_events
SELECT batch_id, (commit_ts::DATE - "timestamp"::DATE)::INT AS days_late, count(*) AS events
FROM screened_web_events
JOIN (SELECT DISTINCT batch_id, commit_ts FROM web_event_changes) USING (batch_id)
WHERE outcome = 'kept'
GROUP BY ALL
