SELECT detected_week, min_score, count(*) FILTER (materiality_score >= min_score) AS event_count,
       count(DISTINCT (github_repo_id, change_type)) FILTER (materiality_score >= min_score) AS entry_count,
       count(DISTINCT github_repo_id) FILTER (materiality_score >= min_score) AS repos
FROM (SELECT *, unnest([1, 2, 3, 4]) AS min_score FROM {{change_events}})
GROUP BY detected_week, min_score
