-- The records of the JSON files, and one row that is not ok for each malformed text.
WITH texts AS (
    SELECT file_name,
           file_name LIKE '%.jsonl' AS by_line,
           unnest(if(by_line, regexp_split_to_array(body, '\r?\n'), [body])) AS text
    FROM landing_files
    WHERE starts_with(file_name, 'products/') OR starts_with(file_name, 'web_events/')
), parsed AS (
    SELECT file_name, by_line, json_valid(text) AS ok, if(ok, text, 'null')::JSON AS value
    FROM texts
    WHERE text <> ''
)
SELECT file_name, ok,
       unnest(if(json_type(value) = 'ARRAY' AND NOT by_line, json_extract(value, '$[*]'), [value]))
           AS record
FROM parsed
