SELECT row_number() OVER (ORDER BY timeline_month DESC, material_events DESC, stars_gained_in_month DESC,
                                   repo_full_name, github_repo_id) AS display_position,
       timeline_month, github_repo_id, repo_full_name, category, priority, days_observed, missing_observation_days,
       stars_at_month_end, stars_gained_in_month, releases, change_events, material_events, is_stale_at_month_end,
       change_types
FROM {{repo_timeline}}
