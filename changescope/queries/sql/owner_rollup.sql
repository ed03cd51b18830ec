WITH changes AS (
    SELECT github_repo_id, detected_at AS observed_date, count(*) AS total,
           count(*) FILTER (materiality_score >= 3) AS material
    FROM {{change_events}} GROUP BY ALL
),
days AS (
    SELECT *, split_part(repo_full_name, '/', 1) AS repo_owner, date_trunc('month', observed_date)::DATE AS month_start
    FROM {{activity_signals}} LEFT JOIN changes USING (github_repo_id, observed_date)
),
weighed AS (
    SELECT *, sum(coalesce(stars_delta_day, 0)) OVER (PARTITION BY repo_owner, month_start, github_repo_id) AS part
    FROM days
)
SELECT repo_owner, month_start, count(DISTINCT github_repo_id) AS repos, count(*) AS observations,
       coalesce(sum(stars_delta_day), 0)::BIGINT AS stars_gained, median(stars_delta_day::DOUBLE) AS median_daily_gain,
       coalesce(sum(total), 0)::BIGINT AS change_events, coalesce(sum(material), 0)::BIGINT AS material_events,
       first(github_repo_id ORDER BY part DESC, github_repo_id) AS top_repo_id
FROM weighed
GROUP BY repo_owner, month_start
