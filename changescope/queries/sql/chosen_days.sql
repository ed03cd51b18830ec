SELECT *, count(*) OVER (PARTITION BY github_repo_id, observed_date) AS names_seen
FROM {{staged_log}}
WHERE github_repo_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY github_repo_id, observed_date ORDER BY repo_full_name, observation_id) = 1
