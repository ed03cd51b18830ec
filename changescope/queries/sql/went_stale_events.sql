SELECT github_repo_id, observed_date AS detected_at, repo_full_name, category, priority, 'went_stale' AS change_type,
       'medium' AS base_materiality, 'active' AS before_value, 'stale' AS after_value, days_since_push,
       json_object('days_since_push', days_since_push, 'threshold_days', 180,
                   'detected_at', observed_date)::VARCHAR AS evidence
FROM {{activity_signals}}
QUALIFY is_stale > lag(is_stale) OVER (PARTITION BY github_repo_id ORDER BY observed_date)
