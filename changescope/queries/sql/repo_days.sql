SELECT github_repo_id, observed_date, observation_id, repo_full_name, category, priority, stars, names_seen
FROM {{chosen_days}}
