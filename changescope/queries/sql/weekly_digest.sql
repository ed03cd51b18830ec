SELECT detected_week, l.github_repo_id, change_type, isoyear(detected_week)::INTEGER AS detected_iso_year,
       week(detected_week)::INTEGER AS detected_iso_week,
       row_number() OVER (
           PARTITION BY detected_week
           ORDER BY materiality_score DESC,
                    list_position(['archived', 'license_changed', 'renamed_or_transferred', 'breaking_release',
                                   'major_release', 'went_stale'], change_type) NULLS LAST,
                    detected_at DESC, repo_full_name, change_type, l.github_repo_id) AS digest_rank,
       repo_full_name, l.category, priority, materiality, materiality_score, detected_at, event_count, before_value,
       after_value, evidence, coalesce(missing_observations, 0) AS week_missing_observations,
       coalesce(repos_with_gaps, 0) AS week_repos_with_gaps, coalesce(dates_with_gaps, 0) AS week_dates_with_gaps
FROM {{weekly_event_groups}} l
LEFT JOIN (SELECT * FROM {{gap_summary}} WHERE grain = 'week') g ON g.period_start = l.detected_week
