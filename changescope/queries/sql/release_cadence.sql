WITH pushes AS (
    SELECT github_repo_id, count(DISTINCT pushed_on) FILTER (pushed_on >= first_day) AS push_days
    FROM (SELECT *, min(observed_date) OVER (PARTITION BY github_repo_id) AS first_day FROM {{chosen_days}})
    GROUP BY github_repo_id
),
shipped AS (
    SELECT *, detected_at - lag(detected_at) OVER (PARTITION BY github_repo_id ORDER BY detected_at) AS waited
    FROM {{release_events}}
)
SELECT github_repo_id, count(detected_at) AS releases, count(matched_marker_ids) AS breaking_releases,
       max(detected_at) AS last_release_on, median(waited::DOUBLE) AS median_interval_days,
       max(waited)::INTEGER AS longest_interval_days, push_days,
       push_days > 0 AND count(detected_at) = 0 AS pushes_without_releases
FROM pushes LEFT JOIN shipped USING (github_repo_id)
GROUP BY github_repo_id, push_days
