WITH answers AS (
    SELECT repo_full_name, landing_id, raw_repo_payload ->> 'full_name' AS api_full_name, stars, latest_release_tag
    FROM {{payload_flatten}}
    QUALIFY row_number() OVER (PARTITION BY repo_full_name ORDER BY observed_at DESC, landing_id DESC) = 1
),
missing AS (
    SELECT m.repo FROM fetch_outcomes m
    WHERE m.status = 'not_found' AND NOT EXISTS (
        SELECT 1 FROM fetch_outcomes o WHERE o.repo = m.repo AND o.status = 'ok' AND o.started_at >= m.started_at)
)
SELECT repo_full_name, category,
       CASE WHEN repo_full_name IN (SELECT repo FROM missing) THEN 'not_found'
            WHEN landing_id IS NULL THEN 'unverified'
            WHEN api_full_name <> repo_full_name THEN 'redirected' ELSE 'ok' END AS verdict,
       api_full_name, stars, latest_release_tag
FROM {{watchlist_normalize}} w LEFT JOIN answers USING (repo_full_name)
