SELECT landing_id, run_id, repo_full_name, observed_at, reason FROM {{inspected_payloads}} WHERE reason IS NOT NULL
