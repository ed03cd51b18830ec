WITH parsed AS (
    SELECT DISTINCT *, if(json_valid(repo_json), repo_json, NULL) AS repo_doc,
                       if(json_valid(release_json), release_json, NULL) AS release_doc
    FROM landed_payloads
)
SELECT p.*, w.category, w.priority,
       CASE WHEN p.repo_full_name IS NULL OR observed_at IS NULL OR collector_version IS NULL THEN 'missing_field'
            WHEN w.entry_no IS NULL THEN 'not_watched'
            WHEN TRY_CAST(regexp_extract(repo_doc ->> '$.id', '^-?[0-9]+$') AS BIGINT) IS NULL THEN 'bad_repo_json'
            WHEN release_json IS NOT NULL AND coalesce(json_type(release_doc), '') NOT IN ('OBJECT', 'NULL')
                 THEN 'bad_release_json' END AS reason
FROM parsed p LEFT JOIN {{watchlist_normalize}} w ON w.repo_full_name = p.repo_full_name
