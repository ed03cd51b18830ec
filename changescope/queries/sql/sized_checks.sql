WITH sizes(prefixes, rows_checked) AS (
    SELECT ['observation', 'name', 'repo', 'category', 'priority'], count(*) FROM repo_observations
    UNION ALL SELECT ['run'], count(*) FROM collection_runs
    UNION ALL SELECT ['history'], count(*) FROM {{state_history}}
    UNION ALL SELECT ['metadata'], count(*) FROM {{metadata_changes}}
    UNION ALL SELECT ['release'], count(*) FROM {{release_events}}
    UNION ALL SELECT ['signals'], count(*) FROM {{activity_signals}}
    UNION ALL SELECT ['gaps'], count(*) FROM {{missing_days}}
    UNION ALL SELECT ['events'], count(*) FROM {{change_events}}
),
checks AS (SELECT 'source' AS suite, * FROM {{source_checks}} UNION ALL SELECT 'model', * FROM {{model_checks}})
SELECT checks.*, rows_checked FROM checks JOIN sizes ON list_contains(prefixes, split_part(check_name, '_', 1))
