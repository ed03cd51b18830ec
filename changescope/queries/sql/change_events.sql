WITH detected AS (
    SELECT *, 'int_metadata_changes' AS source_model FROM {{metadata_changes}}
    UNION ALL BY NAME SELECT *, 'int_release_events' AS source_model FROM {{release_events}}
    UNION ALL BY NAME SELECT *, 'int_activity_signals' AS source_model FROM {{went_stale_events}}
    UNION ALL BY NAME SELECT *, 'int_activity_signals' AS source_model FROM {{star_spike_events}}
),
adjusted AS (
    SELECT e.* EXCLUDE (days_since_push), s.days_since_push, ['low', 'medium', 'high', 'critical'] AS levels,
           if(e.priority = 'high', 1, 0) AS priority_adjustment,
           if(s.days_since_push >= 365, -1, 0) AS abandonment_adjustment
    FROM detected e
    JOIN {{activity_signals}} s ON s.github_repo_id = e.github_repo_id AND s.observed_date = e.detected_at
),
scored AS (
    SELECT *, list_position(levels, base_materiality) + priority_adjustment + abandonment_adjustment AS raw_score,
           list_sort([1, raw_score, 4])[2] AS score
    FROM adjusted
)
SELECT github_repo_id, detected_at, change_type,
       sha256(to_json(struct_pack(github_repo_id, detected_at, change_type))::VARCHAR) AS change_key,
       repo_full_name, category, priority, date_trunc('week', detected_at)::DATE AS detected_week,
       date_trunc('month', detected_at)::DATE AS detected_month, isoyear(detected_at)::INTEGER AS detected_iso_year,
       week(detected_at)::INTEGER AS detected_iso_week, source_model, before_value, after_value, evidence,
       base_materiality, levels[score] AS materiality, score::INTEGER AS materiality_score, priority_adjustment,
       abandonment_adjustment, days_since_push
FROM scored
