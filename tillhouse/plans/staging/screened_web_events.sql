-- The first load, without a batch, and the logged INSERTs: flattened, each with its outcome.
WITH texts AS (
    SELECT batch_id,
           list_transform(
               json_extract_string(if(json_valid(event), event, NULL), [
                   '$.event_id', '$.context.ip', '$.context.referrer', '$.device', '$.event_type',
                   '$.product_id', '$.session_id', '$.user_id', '$.timestamp'
               ]),
               lambda f: if(f IN ('NULL', 'null', ''), NULL, f)
           ) AS f
    FROM (FROM raw_web_events UNION ALL BY NAME FROM web_event_changes WHERE meta_action = 'INSERT')
)
SELECT f[1] AS event_id, f[2] AS ip, f[3] AS referrer, f[4] AS device, f[5] AS event_type,
       f[6] AS product_id, f[7] AS session_id, f[8] AS user_id,
       try_cast(regexp_replace(f[9], '(:[\d.]+)(Z|[+-][\d:]+)$', '\1') AS TIMESTAMP) AS "timestamp",
       batch_id,
       CASE WHEN event_id IS NULL THEN 'missing_id'
            WHEN f[9] IS NULL THEN 'missing_date'
            WHEN "timestamp" IS NULL THEN 'unreadable_date'
            WHEN "timestamp" > TIMESTAMP '2026-09-15' THEN 'future_date'
            WHEN greatest(length(referrer), length(session_id)) > 50
              OR greatest(length(event_id), length(ip), length(device), length(event_type),
                          length(product_id), length(user_id)) > 20 THEN 'too_wide'
            ELSE 'kept'
       END AS outcome
FROM texts
