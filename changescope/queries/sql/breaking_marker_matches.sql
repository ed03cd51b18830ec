WITH notes AS (
    SELECT DISTINCT latest_release_body AS body FROM repo_observations WHERE latest_release_body IS NOT NULL
),
hits AS (
    SELECT body, marker_id, regexp_extract_all(body, '(?is)[^\n]*(?:' || pattern || ')[^\n]*')[1] AS quoted
    FROM notes LEFT JOIN breaking_markers ON coalesce(TRY(regexp_matches(body, '(?is)' || pattern)), false)
)
SELECT sha256(body) AS body_sha256, count(marker_id) AS markers_matched,
       string_agg(marker_id, ',' ORDER BY marker_id) AS matched_marker_ids,
       left(trim(min(quoted), ' '), 300) AS matched_text
FROM hits
GROUP BY body
