WITH numbered AS (
    SELECT *, missing_date - (row_number() OVER (PARTITION BY github_repo_id ORDER BY missing_date))::INTEGER AS stretch
    FROM {{collection_gaps}}
),
weighed AS (SELECT *, count(*) OVER (PARTITION BY github_repo_id, stretch, gap_reason) AS reason_days FROM numbered),
spans AS (
    SELECT github_repo_id, min(missing_date) AS first_missing, max(missing_date) AS last_missing,
           count(*) AS days_missing, first(gap_reason ORDER BY reason_days DESC, gap_reason) AS main_reason,
           max(missing_date) = (SELECT max(observed_date) FROM repo_observations) AS is_ongoing
    FROM weighed GROUP BY github_repo_id, stretch
)
SELECT s.*, count(e.change_type) AS events_on_return
FROM spans s LEFT JOIN {{change_events}} e ON e.github_repo_id = s.github_repo_id AND e.detected_at = s.last_missing + 1
GROUP BY ALL
