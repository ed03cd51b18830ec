WITH marts(table_name, on_day, n) AS (
    SELECT 'dim_repos', last_observed_date, total_change_events FROM {{repo_dimension}}
    UNION ALL SELECT 'fct_change_events', detected_at, 1 FROM {{change_events}}
    UNION ALL SELECT 'agg_weekly_digest', detected_week, event_count FROM {{weekly_digest}}
    UNION ALL SELECT 'agg_category_pulse', pulse_week, change_events FROM {{category_pulse}}
    UNION ALL SELECT 'agg_repo_timeline', timeline_month, change_events FROM {{repo_timeline}}
),
expected(table_name) AS (
    VALUES ('dim_repos'), ('fct_change_events'), ('agg_weekly_digest'), ('agg_category_pulse'), ('agg_repo_timeline'))
SELECT table_name, count(on_day) AS row_count, min(on_day) AS first_date, max(on_day) AS last_date,
       coalesce(sum(n), 0)::BIGINT AS event_total
FROM expected LEFT JOIN marts USING (table_name)
GROUP BY table_name
