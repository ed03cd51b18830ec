WITH scans AS {{breaking_marker_matches}},
edits AS (
    SELECT github_repo_id, observed_date, latest_release_tag,
           lag(latest_release_body) OVER w AS was, latest_release_body AS is_now
    FROM {{chosen_days}}
    WINDOW w AS (PARTITION BY github_repo_id ORDER BY observed_date)
    QUALIFY latest_release_tag = lag(latest_release_tag) OVER w AND was IS DISTINCT FROM is_now
)
SELECT github_repo_id, observed_date AS edited_on, latest_release_tag AS release_tag,
       coalesce(length(was), 0)::INTEGER AS chars_before, coalesce(length(is_now), 0)::INTEGER AS chars_after,
       b.matched_marker_ids AS markers_before, a.matched_marker_ids AS markers_after,
       b.matched_marker_ids IS NULL AND a.matched_marker_ids IS NOT NULL AS became_breaking
FROM edits LEFT JOIN scans b ON b.body_sha256 = sha256(was) LEFT JOIN scans a ON a.body_sha256 = sha256(is_now)
