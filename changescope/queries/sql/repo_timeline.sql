WITH closing AS (
    SELECT *, date_trunc('month', observed_date)::DATE AS timeline_month, count(*) OVER m AS days_observed,
           coalesce(sum(stars_delta_day) OVER m, 0)::BIGINT AS gained
    FROM {{activity_signals}}
    WINDOW m AS (PARTITION BY github_repo_id, date_trunc('month', observed_date))
    QUALIFY observed_date = max(observed_date) OVER m
),
changes AS (
    SELECT github_repo_id, detected_month AS timeline_month, count(*) AS total,
           count(*) FILTER (change_type LIKE '%release%') AS shipped,
           count(*) FILTER (materiality_score >= 3) AS material,
           string_agg(DISTINCT change_type, ',' ORDER BY change_type) AS change_types
    FROM {{change_events}} GROUP BY ALL
),
missing AS (
    SELECT github_repo_id, date_trunc('month', missing_date)::DATE AS timeline_month, count(*) AS lost
    FROM {{missing_days}} GROUP BY ALL
)
SELECT github_repo_id, timeline_month, repo_full_name, category, priority, observed_date AS last_observed_in_month,
       days_observed, coalesce(lost, 0) AS missing_observation_days, stars AS stars_at_month_end,
       gained AS stars_gained_in_month, forks AS forks_at_month_end, open_issues AS open_issues_at_month_end,
       days_since_push AS days_since_push_at_month_end, is_stale AS is_stale_at_month_end,
       coalesce(total, 0) AS change_events, coalesce(shipped, 0) AS releases, coalesce(material, 0) AS material_events,
       change_types
FROM closing
LEFT JOIN changes USING (github_repo_id, timeline_month)
LEFT JOIN missing USING (github_repo_id, timeline_month)
