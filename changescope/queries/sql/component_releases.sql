WITH versioned AS (
    SELECT github_repo_id, observed_date, tag, tag_prefix, [major, minor, patch] AS numbers,
           lag(tag) OVER w AS previous_component_tag, lag([major, minor, patch]) OVER w AS earlier
    FROM {{chosen_days}} JOIN {{version_catalog}} ON tag = latest_release_tag
    WHERE major IS NOT NULL
    WINDOW w AS (PARTITION BY github_repo_id, tag_prefix ORDER BY observed_date)
)
SELECT github_repo_id, observed_date AS detected_at, tag AS release_tag, tag_prefix, previous_component_tag,
       CASE WHEN earlier IS NULL THEN 'first' WHEN numbers = earlier THEN 'same' WHEN numbers < earlier THEN 'rollback'
            WHEN numbers[1] > earlier[1] THEN 'major' WHEN numbers[2] > earlier[2] THEN 'minor' ELSE 'patch' END AS bump
FROM versioned SEMI JOIN {{new_releases}} USING (github_repo_id, observed_date)
