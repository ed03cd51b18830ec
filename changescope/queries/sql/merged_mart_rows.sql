WITH merged AS {{merged_log}}
SELECT * FROM (
    WITH repo_observations AS (SELECT * FROM merged)
    SELECT 'dim_repos' AS table_name, last_observed_date AS row_date, total_change_events AS event_total, *
    FROM {{repo_dimension}}
    UNION ALL BY NAME
    SELECT 'fct_change_events' AS table_name, detected_at AS row_date, 1 AS event_total, * FROM {{change_events}}
    UNION ALL BY NAME
    SELECT 'agg_weekly_digest' AS table_name, detected_week AS row_date, event_count AS event_total, *
    FROM {{weekly_digest}}
    UNION ALL BY NAME
    SELECT 'agg_category_pulse' AS table_name, pulse_week AS row_date, change_events AS event_total, *
    FROM {{category_pulse}}
    UNION ALL BY NAME
    SELECT 'agg_repo_timeline' AS table_name, timeline_month AS row_date, change_events AS event_total, *
    FROM {{repo_timeline}}
)
