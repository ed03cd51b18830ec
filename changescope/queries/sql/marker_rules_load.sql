SELECT marker_id, pattern, marker_kind, description,
       CASE WHEN marker_kind IS NULL OR description IS NULL THEN 'missing_value'
            WHEN marker_kind NOT IN ('conventional_commit', 'heading', 'prose') THEN 'unknown_kind'
            WHEN TRY(regexp_matches('', pattern)) IS NULL THEN 'bad_pattern' END AS problem
FROM breaking_markers
