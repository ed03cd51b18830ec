WITH conditions AS (
    SELECT github_repo_id, observed_date, repo_full_name, stars,
           unnest(['archived', 'moved', 'stale']) AS condition_name,
           unnest([is_archived, api_full_name <> repo_full_name, observed_date - pushed_on >= 180]) IS TRUE AS holds
    FROM {{chosen_days}}
)
SELECT github_repo_id, condition_name, arg_min(repo_full_name, observed_date) AS repo_full_name,
       min(observed_date) AS first_observed_date, arg_max(holds, observed_date) AS still_holds,
       arg_max_null(stars, observed_date) AS latest_stars
FROM conditions
GROUP BY github_repo_id, condition_name
HAVING arg_min(holds, observed_date)
