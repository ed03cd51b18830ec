WITH objects AS (
    SELECT date_trunc('week', observed_date)::DATE AS week_start, doc FROM {{staged_log}}
    WHERE json_type(doc) = 'OBJECT'
),
members AS (SELECT week_start, doc, unnest(list_distinct(json_keys(doc))) AS payload_key FROM objects),
present AS (
    SELECT week_start, payload_key, count(*) AS with_key,
           count(*) FILTER (json_type(doc, '$."' || payload_key || '"') = 'NULL') AS with_null
    FROM members GROUP BY ALL
),
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT payload_key) FROM present)) AS payload_key
    FROM (SELECT week_start, count(*) AS payloads FROM objects GROUP BY ALL)
),
filled AS (
    SELECT week_start, payload_key, payloads, coalesce(with_key, 0) AS with_key, coalesce(with_null, 0) AS with_null
    FROM grid LEFT JOIN present USING (week_start, payload_key)
)
SELECT *, CASE WHEN with_key > 0 AND lag(with_key) OVER w = 0 THEN 'appeared'
               WHEN with_key = 0 AND lag(with_key) OVER w > 0 THEN 'vanished' END AS drift
FROM filled
WINDOW w AS (PARTITION BY payload_key ORDER BY week_start)
