SELECT *, lag(latest_release_tag) OVER w AS previous_tag
FROM {{chosen_days}}
WINDOW w AS (PARTITION BY github_repo_id ORDER BY observed_date)
QUALIFY row_number() OVER w > 1 AND coalesce(latest_release_tag <> previous_tag, latest_release_tag IS NOT NULL)
