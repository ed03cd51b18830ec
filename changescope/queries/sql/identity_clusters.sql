WITH RECURSIVE known AS (
    SELECT DISTINCT github_repo_id, translate(raw, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM (SELECT github_repo_id, unnest([repo_full_name, api_full_name]) AS raw FROM {{staged_log}})
    WHERE github_repo_id IS NOT NULL AND raw IS NOT NULL
),
reach(origin, reached) AS (
    SELECT github_repo_id, github_repo_id FROM known
    UNION
    SELECT origin, b.github_repo_id
    FROM reach JOIN known a ON a.github_repo_id = reached JOIN known b ON b.name = a.name
)
SELECT origin AS github_repo_id, min(reached) AS cluster_id, count(DISTINCT reached) AS cluster_size,
       count(DISTINCT name) AS cluster_names
FROM reach JOIN known ON known.github_repo_id = reached
GROUP BY origin
