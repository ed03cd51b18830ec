SELECT row_number() OVER (ORDER BY detected_at DESC, materiality_score DESC, repo_full_name, change_type,
                                   github_repo_id) AS display_position,
       detected_at, github_repo_id, repo_full_name, category, change_type, materiality, materiality_score, before_value,
       after_value, evidence
FROM {{change_events}}
