SELECT id, repo_full_name, category, priority, observed_at, observed_date, collector_version, stars, is_archived,
       description, homepage, topics, repo_pushed_at, latest_release_tag
FROM repo_observations
WHERE observed_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
