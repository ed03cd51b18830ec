SELECT * FROM {{payload_flatten}} QUALIFY landing_id = max(landing_id) OVER (PARTITION BY repo_full_name, observed_date)
