WITH lines AS (
    SELECT detected_week, github_repo_id, change_type, min(repo_full_name) AS repo_full_name, min(category) AS category,
           min(priority) AS priority, count(*) AS event_count, max(e.detected_at) AS detected_at,
           max(e.materiality_score) AS materiality_score, arg_max(materiality, e.materiality_score) AS materiality,
           first(e.before_value ORDER BY e.detected_at) AS before_value,
           last(e.after_value ORDER BY e.detected_at) AS after_value,
           string_agg(e.after_value, ' -> ' ORDER BY e.detected_at) AS all_after_values,
           last(e.evidence ORDER BY e.detected_at) AS latest
    FROM {{change_events}} e
    WHERE e.materiality_score >= 2
    GROUP BY detected_week, github_repo_id, change_type
)
SELECT * EXCLUDE (latest),
       left(latest, -1) || ',' || right(json_object('event_count', event_count, 'first_before', before_value,
           'last_after', after_value, 'all_after_values', all_after_values)::VARCHAR, -1) AS evidence
FROM lines
