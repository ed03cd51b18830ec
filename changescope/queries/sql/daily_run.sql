WITH merged AS {{merged_log}}
SELECT detected_week, github_repo_id, change_type, digest_rank, repo_full_name, category, priority, materiality,
       detected_at, event_count, before_value, after_value, week_missing_observations
FROM (WITH repo_observations AS (SELECT * FROM merged) SELECT * FROM {{weekly_digest}})
