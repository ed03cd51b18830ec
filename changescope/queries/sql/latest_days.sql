SELECT * FROM {{chosen_days}} QUALIFY observed_date = max(observed_date) OVER (PARTITION BY github_repo_id)
