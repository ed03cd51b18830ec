SELECT landing_id, repo_full_name, category, priority, observed_at,
       make_timestamp(epoch_us(observed_at))::DATE AS observed_date, collector_version,
       TRY_CAST(repo_doc ->> 'stargazers_count' AS INTEGER) AS stars,
       TRY_CAST(repo_doc ->> 'forks_count' AS INTEGER) AS forks,
       TRY_CAST(repo_doc ->> 'open_issues_count' AS INTEGER) AS open_issues,
       TRY_CAST(repo_doc ->> 'subscribers_count' AS INTEGER) AS subscribers,
       repo_doc ->> '$.license.spdx_id' AS license_spdx,
       TRY_CAST(repo_doc ->> 'archived' AS BOOLEAN) AS is_archived,
       TRY_CAST(repo_doc ->> 'disabled' AS BOOLEAN) AS is_disabled,
       TRY_CAST(repo_doc ->> 'fork' AS BOOLEAN) AS is_fork,
       repo_doc ->> 'default_branch' AS default_branch,
       repo_doc ->> 'description' AS description,
       repo_doc ->> 'homepage' AS homepage,
       repo_doc ->> '$.topics[*]' AS topics,
       repo_doc ->> 'language' AS primary_language,
       TRY_CAST(repo_doc ->> 'size' AS INTEGER) AS size_kb,
       TRY_CAST(repo_doc ->> 'created_at' AS TIMESTAMPTZ) AS repo_created_at,
       TRY_CAST(repo_doc ->> 'pushed_at' AS TIMESTAMPTZ) AS repo_pushed_at,
       TRY_CAST(repo_doc ->> 'updated_at' AS TIMESTAMPTZ) AS repo_updated_at,
       release_doc ->> 'tag_name' AS latest_release_tag,
       release_doc ->> 'name' AS latest_release_name,
       TRY_CAST(release_doc ->> 'published_at' AS TIMESTAMPTZ) AS latest_release_published_at,
       TRY_CAST(release_doc ->> 'prerelease' AS BOOLEAN) AS latest_release_is_prerelease,
       nullif(release_doc ->> 'body', '') AS latest_release_body,
       sha256(nullif(release_doc ->> 'body', '')) AS latest_release_body_sha256,
       repo_json AS raw_repo_payload,
       if(len(json_keys(release_doc)) > 0, release_json, NULL) AS raw_release_payload
FROM {{inspected_payloads}}
WHERE reason IS NULL
