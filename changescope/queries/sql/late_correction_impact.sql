SELECT github_repo_id, detected_at, change_type,
       if(o.change_key IS NULL, 'added', if(n.change_key IS NULL, 'retracted', 'revised')) AS impact,
       (detected_at <= (SELECT max(observed_date) FROM repo_observations)) IS TRUE AS is_backdated,
       o.before_value AS old_before_value, n.before_value AS new_before_value, o.after_value AS old_after_value,
       n.after_value AS new_after_value, o.materiality_score AS old_score, n.materiality_score AS new_score
FROM {{change_events}} o FULL JOIN {{merged_change_events}} n USING (github_repo_id, detected_at, change_type)
WHERE o.before_value IS DISTINCT FROM n.before_value OR o.after_value IS DISTINCT FROM n.after_value
   OR o.materiality_score IS DISTINCT FROM n.materiality_score
