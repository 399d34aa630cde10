-- The first ten records of each CSV file, and of each JSON file that is well-formed throughout.
WITH pieces AS (
    SELECT file_name, regexp_extract(file_name, '\.(csv|jsonl?)$', 1) AS format,
           if(format = 'json', [body], regexp_split_to_array(body, '\r?\n')) AS lines,
           [line FOR line IN lines[if(format = 'csv', 2, 1):] IF line <> ''] AS texts
    FROM landing_files
    WHERE format = 'csv' OR format <> '' AND list_bool_and([json_valid(x) FOR x IN texts])
), listed AS (
    SELECT file_name, format,
           CASE WHEN format <> 'json' THEN texts
                WHEN json_type(texts[1]) = 'ARRAY' THEN json_extract(texts[1], '$[*]')::VARCHAR[]
                ELSE texts END AS records
    FROM pieces
)
SELECT file_name, record_no::INT AS record_no,
       if(format = 'csv', [
           if(field IN ('NULL', 'null', ''), NULL, field)
           FOR field IN [
               if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1)
           ]
       ], NULL) AS fields,
       if(format = 'csv', NULL, text) AS record
FROM (
    SELECT *, unnest(records[:10]) AS text, generate_subscripts(records[:10], 1) AS record_no
    FROM listed
)
