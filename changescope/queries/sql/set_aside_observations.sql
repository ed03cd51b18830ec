SELECT s.observation_id, s.repo_full_name, observed_date, github_repo_id,
       if(github_repo_id IS NULL, 'missing_repo_id', 'shared_repo_id') AS reason,
       d.observation_id AS chosen_observation_id
FROM {{staged_log}} s LEFT JOIN {{repo_days}} d USING (github_repo_id, observed_date)
WHERE s.observation_id IS DISTINCT FROM d.observation_id
