SELECT repo_full_name, observed_date, if(action = 'inserted', NULL, id) AS id, action, category, priority, observed_at,
       collector_version, stars, forks, license_spdx, is_archived, description, repo_pushed_at, latest_release_tag,
       latest_release_body_sha256
FROM {{merged_log}}
