WITH changes AS {{metadata_changes}}, pushes AS {{chosen_days}}, stalls AS {{went_stale_events}},
transfers AS (
    SELECT github_repo_id, detected_at AS transferred_on, string_split(before_value, '/')[1] AS from_owner,
           string_split(after_value, '/')[1] AS to_owner
    FROM changes WHERE change_type = 'renamed_or_transferred'
),
followed AS (
    SELECT t.*,
           (SELECT count(DISTINCT pushed_on) FROM pushes p
            WHERE p.github_repo_id = t.github_repo_id AND pushed_on > transferred_on) AS push_days_after,
           (SELECT min(detected_at) FROM stalls s
            WHERE s.github_repo_id = t.github_repo_id AND detected_at >= transferred_on) AS went_stale_on,
           (SELECT min(detected_at) FILTER (change_type = 'archived') FROM changes c
            WHERE c.github_repo_id = t.github_repo_id AND detected_at >= transferred_on) AS archived_on
    FROM transfers t
    WHERE translate(from_owner, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
       <> translate(to_owner, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
)
SELECT *, went_stale_on IS NOT NULL OR archived_on IS NOT NULL AS went_quiet FROM followed
