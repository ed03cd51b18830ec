WITH dim AS {{repo_dimension}}, fact AS {{change_events}},
profiles AS (
    SELECT 'dim_repos' AS table_name, * FROM (
        UNPIVOT (SELECT [lower(typeof(min(COLUMNS(*)))), (count(*) - count(COLUMNS(*)))::VARCHAR] FROM dim)
        ON COLUMNS(*) INTO NAME column_name VALUE profile)
    UNION ALL
    SELECT 'fct_change_events', * FROM (
        UNPIVOT (SELECT [lower(typeof(min(COLUMNS(*)))), (count(*) - count(COLUMNS(*)))::VARCHAR] FROM fact)
        ON COLUMNS(*) INTO NAME column_name VALUE profile)
)
SELECT table_name, column_name,
       CASE profile[1] WHEN 'varchar' THEN 'string' WHEN 'integer' THEN 'int'
            WHEN 'timestamp with time zone' THEN 'timestamp' ELSE profile[1] END AS data_type,
       column_name IN ('github_repo_id', 'repo_full_name') OR if(table_name = 'dim_repos',
           column_name IN ('category', 'is_archived', 'is_stale', 'days_tracked', 'total_change_events',
                           'material_change_events', 'missing_observation_days', 'is_renamed_from_config'),
           column_name IN ('change_key', 'detected_at', 'detected_week', 'detected_month', 'change_type',
                           'source_model', 'evidence', 'base_materiality', 'materiality', 'materiality_score'))
           AS is_required,
       profile[2]::BIGINT AS null_count, if(is_required AND null_count > 0, 'fail', 'pass') AS status
FROM profiles
