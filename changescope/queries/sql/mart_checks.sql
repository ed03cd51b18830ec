WITH dim AS {{repo_dimension}}, fact AS {{change_events}}, digest AS {{weekly_digest}},
pulse AS {{category_pulse}}, timeline AS {{repo_timeline}},
counts(check_name, violations) AS (
    SELECT 'dim_id_unique', count(*) FROM (SELECT 1 FROM dim GROUP BY github_repo_id HAVING count(*) > 1)
    UNION ALL SELECT 'dim_name_unique', count(*) FROM (SELECT 1 FROM dim GROUP BY repo_full_name HAVING count(*) > 1)
    UNION ALL SELECT 'dim_required', count(*) FROM dim WHERE category IS NULL OR is_archived IS NULL
    UNION ALL SELECT 'dim_category_accepted', count(*) FROM dim
        WHERE category NOT IN ('coding-agents', 'mcp-servers', 'skills-and-plugins', 'eval-harnesses', 'orchestration',
                               'model-serving', 'unclassified')
    UNION ALL SELECT 'fact_key_unique', count(*) FROM (SELECT 1 FROM fact GROUP BY change_key HAVING count(*) > 1)
    UNION ALL SELECT 'fact_repo_exists', count(*) FROM fact ANTI JOIN dim USING (github_repo_id)
    UNION ALL SELECT 'fact_has_evidence', count(*) FROM fact WHERE coalesce(length(evidence), 0) < 3
    UNION ALL SELECT 'fact_not_early', count(*) FROM fact
        ANTI JOIN {{repo_days}} d ON d.github_repo_id = fact.github_repo_id AND d.observed_date <= fact.detected_at
    UNION ALL SELECT 'digest_grain', count(*)
        FROM (SELECT 1 FROM digest GROUP BY detected_week, github_repo_id, change_type HAVING count(*) > 1)
    UNION ALL SELECT 'digest_threshold', count(*) FROM digest WHERE materiality_score < 2
    UNION ALL SELECT 'digest_archived_major', count(*) FROM {{archived_major_conflicts}}
    UNION ALL SELECT 'pulse_grain', count(*)
        FROM (SELECT 1 FROM pulse GROUP BY pulse_week, category HAVING count(*) > 1)
    UNION ALL SELECT 'pulse_breaking_within_releases', count(*) FROM pulse WHERE breaking_releases > releases
    UNION ALL SELECT 'timeline_grain', count(*)
        FROM (SELECT 1 FROM timeline GROUP BY github_repo_id, timeline_month HAVING count(*) > 1)
    UNION ALL SELECT 'timeline_material_within_events', count(*) FROM timeline WHERE material_events > change_events
)
SELECT *, if(violations = 0, 'pass', 'fail') AS status FROM counts
