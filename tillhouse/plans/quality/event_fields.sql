-- The fields of the raw events down to two levels, by JSON type.
WITH objects AS (
    SELECT event FROM raw_web_events WHERE json_type(if(json_valid(event), event, NULL)) = 'OBJECT'
), top_level AS (
    SELECT f.key AS path, f.value, f.type FROM objects, json_each(event) f
), fields AS (
    FROM top_level
    UNION ALL
    SELECT parent.path || '.' || f.key, f.value, f.type
    FROM (FROM top_level WHERE type = 'OBJECT') parent, json_each(parent.value) f
)
SELECT path,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS occurrences,
       max(length(json_extract_string(value, '$'))) FILTER (type = 'VARCHAR') AS max_length
FROM fields
GROUP BY ALL
