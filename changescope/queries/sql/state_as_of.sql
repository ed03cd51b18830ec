SELECT l.lookup_id, l.repo_full_name, l.as_of_date, h.valid_from IS NOT NULL AS is_found, h.github_repo_id,
       h.state_sequence, h.valid_from, h.valid_to, h.api_full_name, h.license_spdx, h.is_archived, h.default_branch,
       h.category
FROM state_lookups l
LEFT JOIN {{state_history}} h
       ON h.repo_full_name = l.repo_full_name AND l.as_of_date BETWEEN h.valid_from AND coalesce(h.valid_to, 'infinity')
QUALIFY row_number() OVER (PARTITION BY l.lookup_id ORDER BY h.valid_from DESC, h.github_repo_id DESC) = 1
