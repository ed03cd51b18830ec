WITH signals AS {{activity_signals}},
grid AS (
    SELECT category, unnest((SELECT list(DISTINCT date_trunc('week', observed_date)::DATE) FROM signals)) AS pulse_week
    FROM (SELECT DISTINCT category FROM {{latest_days}})
),
facts AS (
    SELECT 'day' AS kind, observed_date AS on_day, category, github_repo_id, stars_delta_day, is_stale, days_since_push
    FROM signals
    UNION ALL BY NAME
    SELECT 'event' AS kind, detected_at AS on_day, category, change_type, materiality_score FROM {{change_events}}
    UNION ALL BY NAME
    SELECT 'gap' AS kind, missing_date AS on_day, category, github_repo_id FROM {{missing_days}}
)
SELECT pulse_week, g.category, count(DISTINCT github_repo_id) FILTER (kind = 'day') AS repos_observed,
       coalesce(sum(stars_delta_day), 0)::BIGINT AS stars_gained,
       count(DISTINCT github_repo_id) FILTER (is_stale) AS repos_stale,
       (round(sum(days_since_push) * 10 / count(days_since_push))::BIGINT * 0.1)::DECIMAL(18, 1) AS avg_days_since_push,
       count(change_type) AS change_events, count(*) FILTER (change_type LIKE '%release%') AS releases,
       count(*) FILTER (change_type = 'breaking_release') AS breaking_releases,
       count(*) FILTER (change_type = 'went_stale') AS repos_went_stale,
       count(*) FILTER (change_type = 'archived') AS repos_archived,
       count(*) FILTER (materiality_score >= 3) AS material_events,
       count(*) FILTER (kind = 'gap') AS missing_observations,
       count(DISTINCT github_repo_id) FILTER (kind = 'gap') AS repos_with_gaps
FROM grid g LEFT JOIN facts f ON f.category = g.category AND date_trunc('week', on_day)::DATE = pulse_week
GROUP BY pulse_week, g.category
