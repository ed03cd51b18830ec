SELECT observation_id, github_repo_id, repo_full_name, api_full_name, repo_owner, repo_name, api_repo_owner, category,
       priority, observed_at, observed_date, collector_version, stars, forks, open_issues, license_spdx, is_archived,
       is_disabled, is_fork, default_branch, description, homepage, topics, primary_language, repo_created_at,
       repo_pushed_at, latest_release_tag
FROM {{staged_log}}
