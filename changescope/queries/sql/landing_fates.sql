SELECT landing_id, repo_full_name, observed_date, category, priority, stars FROM {{latest_writes}}
UNION ALL BY NAME SELECT landing_id, repo_full_name, reason FROM {{payload_quarantine}}
