WITH parsed AS (SELECT *, if(json_valid(raw_repo_payload), raw_repo_payload, NULL) AS doc FROM repo_observations)
SELECT * EXCLUDE (id, topics), id AS observation_id,
       TRY_CAST(regexp_extract(doc ->> '$.id', '^-?[0-9]+$') AS BIGINT) AS github_repo_id,
       doc ->> '$.full_name' AS api_full_name, split_part(repo_full_name, '/', 1) AS repo_owner,
       split_part(repo_full_name, '/', 2) AS repo_name, string_split(doc ->> '$.full_name', '/')[1] AS api_repo_owner,
       coalesce(array_to_string(list_sort(topics), ','), '') AS topics,
       coalesce(list_distinct(parsed.topics), []) AS topic_set,
       make_timestamp(epoch_us(repo_pushed_at))::DATE AS pushed_on
FROM parsed
