WITH moved AS (
    SELECT *, row_number() OVER (PARTITION BY github_repo_id ORDER BY detected_at) AS n
    FROM {{metadata_changes}} WHERE change_type = 'license_changed'
)
SELECT m.category, m.before_value AS from_license, m.after_value AS to_license, count(*) AS moves,
       count(DISTINCT m.github_repo_id) AS repos, min(m.detected_at) AS first_detected_at,
       max(m.detected_at) AS last_detected_at, count(b.n) AS undone
FROM moved m
LEFT JOIN moved b
       ON b.github_repo_id = m.github_repo_id AND b.n = m.n + 1 AND b.after_value IS NOT DISTINCT FROM m.before_value
GROUP BY 1, 2, 3
