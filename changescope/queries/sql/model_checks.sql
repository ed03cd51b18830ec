WITH h AS {{state_history}}, r AS {{release_events}}, s AS {{activity_signals}},
counts(check_name, violations) AS (
    SELECT 'history_grain', count(*) FROM (SELECT 1 FROM h GROUP BY github_repo_id, state_sequence HAVING count(*) > 1)
    UNION ALL SELECT 'history_archived_required', count(*) - count(is_archived) FROM h
    UNION ALL SELECT 'history_validity', count(*) FROM h WHERE valid_to < valid_from
    UNION ALL SELECT 'metadata_values_differ', count(*) FROM {{metadata_changes}}
        WHERE before_value IS NOT DISTINCT FROM after_value
    UNION ALL SELECT 'release_values_differ', count(*) FROM r WHERE before_value IS NOT DISTINCT FROM after_value
    UNION ALL SELECT 'release_names_rules', count(*) - count(matched_marker_ids) FROM r
        WHERE change_type = 'breaking_release'
    UNION ALL SELECT 'signals_grain', count(*)
        FROM (SELECT 1 FROM s GROUP BY github_repo_id, observed_date HAVING count(*) > 1)
    UNION ALL SELECT 'signals_spike_required', count(*) - count(is_star_spike) FROM s
    UNION ALL SELECT 'signals_spike_has_history', count(*) FROM s WHERE is_star_spike AND days_of_history < 90
    UNION ALL SELECT 'signals_rate_has_history', count(stars_per_day_recent) FROM s WHERE days_of_history < 7
    UNION ALL SELECT 'gaps_grain', count(*)
        FROM (SELECT 1 FROM {{missing_days}} GROUP BY github_repo_id, missing_date HAVING count(*) > 1)
    UNION ALL SELECT 'events_score_range', count(*) FROM {{change_events}}
        WHERE coalesce(materiality_score, 0) NOT IN (1, 2, 3, 4)
)
SELECT *, if(violations = 0, 'pass', if(check_name = 'signals_spike_required', 'warn', 'fail')) AS status FROM counts
