WITH RECURSIVE owners AS (
    SELECT DISTINCT github_repo_id, translate(raw, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM (SELECT github_repo_id, unnest([repo_owner, api_repo_owner]) AS raw FROM {{staged_log}})
    WHERE github_repo_id IS NOT NULL AND raw IS NOT NULL
),
reach(origin, reached) AS (
    SELECT name, name FROM owners
    UNION
    SELECT origin, b.name
    FROM reach JOIN owners a ON a.name = reached JOIN owners b ON b.github_repo_id = a.github_repo_id
)
SELECT origin AS owner_name, min(reached) AS group_name, count(DISTINCT reached) AS group_owners,
       count(DISTINCT github_repo_id) AS group_repos
FROM reach JOIN owners ON name = reached
GROUP BY origin
