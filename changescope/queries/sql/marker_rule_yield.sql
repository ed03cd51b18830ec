WITH verdicts AS (
    SELECT repo_full_name, release_tag AS after_value, last(is_breaking ORDER BY reviewed_at, review_id) AS verdict
    FROM release_reviews WHERE is_breaking IS NOT NULL GROUP BY ALL
),
fired AS (
    SELECT matched_marker_ids, verdict, unnest(string_split(matched_marker_ids, ',')) AS marker_id
    FROM {{release_events}} LEFT JOIN verdicts USING (repo_full_name, after_value)
)
SELECT marker_id, marker_kind, count(matched_marker_ids) AS releases_matched,
       count(*) FILTER (matched_marker_ids = marker_id) AS sole_matches, count(verdict) AS reviewed,
       count(*) FILTER (verdict) AS confirmed, count(*) FILTER (verdict) / nullif(count(verdict), 0) AS confirmed_share
FROM breaking_markers LEFT JOIN fired USING (marker_id)
GROUP BY marker_id, marker_kind
