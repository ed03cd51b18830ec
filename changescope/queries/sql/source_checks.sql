WITH s AS {{stage_observations}},
counts(check_name, violations) AS (
    SELECT 'observation_required', count(*) FROM s
        WHERE observation_id IS NULL OR repo_full_name IS NULL OR observed_date IS NULL
    UNION ALL SELECT 'observation_id_unique', count(*)
        FROM (SELECT 1 FROM s GROUP BY observation_id HAVING count(observation_id) > 1)
    UNION ALL SELECT 'name_day_unique', count(*)
        FROM (SELECT 1 FROM s GROUP BY repo_full_name, observed_date HAVING count(*) > 1)
    UNION ALL SELECT 'repo_id_required', count(*) - count(github_repo_id) FROM s
    UNION ALL SELECT 'repo_id_day_unique', count(*)
        FROM (SELECT 1 FROM s GROUP BY github_repo_id, observed_date HAVING count(github_repo_id) > 1)
    UNION ALL SELECT 'category_accepted', count(*) FROM s
        WHERE category NOT IN ('coding-agents', 'mcp-servers', 'skills-and-plugins', 'eval-harnesses', 'orchestration',
                               'model-serving', 'unclassified')
    UNION ALL SELECT 'priority_accepted', count(*) FROM s WHERE priority NOT IN ('high', 'normal', 'low')
    UNION ALL SELECT 'run_required', count(*) FROM collection_runs
        WHERE run_id IS NULL OR started_at IS NULL OR repos_succeeded IS NULL
    UNION ALL SELECT 'run_id_unique', count(*)
        FROM (SELECT 1 FROM collection_runs GROUP BY run_id HAVING count(run_id) > 1)
)
SELECT *, if(violations = 0, 'pass', 'fail') AS status FROM counts
