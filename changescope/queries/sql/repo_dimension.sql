WITH changes AS (
    SELECT github_repo_id, count(*) AS total, count(*) FILTER (materiality_score >= 3) AS material,
           max(detected_at) AS latest
    FROM {{change_events}} GROUP BY ALL
),
missing AS (SELECT github_repo_id, count(*) AS lost FROM {{missing_days}} GROUP BY ALL)
SELECT h.github_repo_id, h.repo_full_name, api_full_name, repo_owner, repo_name, h.category, h.priority, license_spdx,
       is_archived, is_fork, default_branch, description, homepage, primary_language, topics, repo_created_at,
       repo_pushed_at, stars, forks, open_issues, days_since_push, is_stale IS TRUE AS is_stale,
       valid_from AS current_state_since, last_observed_date, days_of_history AS days_tracked,
       coalesce(c.total, 0) AS total_change_events, coalesce(c.material, 0) AS material_change_events,
       c.latest AS last_change_detected_at, coalesce(m.lost, 0) AS missing_observation_days,
       coalesce(api_full_name <> h.repo_full_name, true) AS is_renamed_from_config,
       if(state_sequence = 1, is_archived, false) AS was_archived_before_tracking
FROM {{state_history}} h
JOIN {{activity_signals}} s ON s.github_repo_id = h.github_repo_id AND s.observed_date = h.last_observed_date
LEFT JOIN changes c ON c.github_repo_id = h.github_repo_id
LEFT JOIN missing m ON m.github_repo_id = h.github_repo_id
WHERE h.valid_to IS NULL
