WITH trial AS (SELECT * FROM breaking_markers WHERE marker_kind IS DISTINCT FROM 'heading')
SELECT github_repo_id, detected_at, o.repo_full_name, o.after_value AS release_tag, o.change_type AS old_change_type,
       n.change_type AS new_change_type, o.materiality_score AS old_score, n.materiality_score AS new_score,
       o.materiality_score >= 2 AND n.materiality_score < 2 AS leaves_digest
FROM {{change_events}} o
JOIN (WITH breaking_markers AS (SELECT * FROM trial) SELECT * FROM {{change_events}}) n
     USING (github_repo_id, detected_at, source_model)
WHERE source_model = 'int_release_events' AND o.change_type <> n.change_type
