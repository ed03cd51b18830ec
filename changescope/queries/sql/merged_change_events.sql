WITH merged AS {{merged_log}}
SELECT * FROM (WITH repo_observations AS (SELECT * FROM merged) SELECT * FROM {{change_events}})
