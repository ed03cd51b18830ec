SELECT 'source' AS suite, check_name, violations, status FROM {{source_checks}}
UNION ALL SELECT 'model', check_name, violations, status FROM {{model_checks}}
UNION ALL SELECT 'mart', check_name, violations, status FROM {{mart_checks}}
UNION ALL SELECT 'schema', table_name || '.' || column_name, if(is_required, null_count, 0), status
    FROM {{mart_schema_contract}}
UNION ALL SELECT 'set_aside', kind || '_id', count(reason), if(count(reason) > 0, 'warn', 'pass')
    FROM (VALUES ('missing'), ('shared')) kinds(kind)
    LEFT JOIN {{set_aside_observations}} ON reason = kind || '_repo_id'
    GROUP BY kind
