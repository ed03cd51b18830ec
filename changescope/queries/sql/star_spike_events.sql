WITH starts AS (
    SELECT *, stars_per_day_recent AS recent, stars_per_day_baseline AS usual FROM {{activity_signals}}
    QUALIFY is_star_spike > lag(is_star_spike) OVER (PARTITION BY github_repo_id ORDER BY observed_date)
)
SELECT github_repo_id, observed_date AS detected_at, repo_full_name, category, priority, 'star_spike' AS change_type,
       'low' AS base_materiality, usual::VARCHAR AS before_value, recent::VARCHAR AS after_value,
       stars, days_of_history, stars_per_day_recent, stars_per_day_baseline,
       (round((recent * 100000)::BIGINT / (usual * 1000)::BIGINT)::BIGINT * 0.01)::DECIMAL(18, 2) AS multiple,
       concat('{"stars":', stars, ',"stars_per_day_recent":', recent, ',"stars_per_day_baseline":', usual,
              ',"multiple":', multiple, ',"days_of_history":', days_of_history,
              ',"detected_at":"', observed_date, '"}') AS evidence
FROM starts
