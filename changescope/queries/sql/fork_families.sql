WITH RECURSIVE repos AS (
    SELECT github_repo_id, stars,
           TRY_CAST(regexp_extract(doc ->> '$.parent.id', '^-?[0-9]+$') AS BIGINT) AS parent_repo_id
    FROM {{latest_days}}
),
descent(github_repo_id, root_repo_id, fork_depth) AS (
    SELECT github_repo_id, coalesce(parent_repo_id, github_repo_id), if(parent_repo_id IS NULL, 0, 1) FROM repos
    WHERE parent_repo_id IS NULL OR parent_repo_id NOT IN (SELECT github_repo_id FROM repos)
    UNION ALL
    SELECT r.github_repo_id, root_repo_id, fork_depth + 1
    FROM descent d JOIN repos r ON r.parent_repo_id = d.github_repo_id
),
families AS (
    SELECT root_repo_id, count(*) AS family_size, coalesce(sum(stars), 0)::BIGINT AS family_stars
    FROM descent JOIN repos USING (github_repo_id) GROUP BY root_repo_id
)
SELECT github_repo_id, parent_repo_id, root_repo_id, fork_depth, family_size, family_stars
FROM repos LEFT JOIN descent USING (github_repo_id) LEFT JOIN families USING (root_repo_id)
