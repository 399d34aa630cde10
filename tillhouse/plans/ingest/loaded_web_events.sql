-- The records of the event files that hold no malformed JSON.
-- uses: json_records
SELECT file_name,
       nullif(nullif(nullif(json_extract_string(record, '$.event_id'), 'NULL'), 'null'), '')
           AS event_id,
       record::VARCHAR AS event
FROM json_records
WHERE starts_with(file_name, 'web_events/')
  AND file_name NOT IN (SELECT file_name FROM json_records WHERE NOT ok)
