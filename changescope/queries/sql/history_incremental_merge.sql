WITH merged AS {{merged_log}},
versions AS (
    SELECT 1 AS version, * FROM {{state_history}}
    UNION ALL
    SELECT 2, * FROM (WITH repo_observations AS (SELECT * FROM merged) SELECT * FROM {{state_history}})
),
shown AS (
    SELECT github_repo_id, valid_from, version,
           struct_pack(state_sequence, valid_to, last_observed_date, days_observed_in_state, api_full_name,
                       license_spdx, is_archived, category, priority) AS period
    FROM versions
),
compared AS (
    SELECT github_repo_id, valid_from, arg_max(period, version) AS newest,
           CASE WHEN min(version) = 2 THEN 'inserted' WHEN max(version) = 1 THEN 'deleted'
                WHEN count(DISTINCT period) = 2 THEN 'updated' ELSE 'kept' END AS action
    FROM shown
    GROUP BY github_repo_id, valid_from
)
SELECT github_repo_id, valid_from, action, newest.* FROM compared
