WITH found AS (SELECT *, TRY_CAST(doc ->> 'subscribers_count' AS INTEGER) AS in_payload FROM {{staged_log}})
SELECT observation_id, repo_full_name, observed_date, coalesce(f.subscribers, in_payload) AS subscribers,
       f.subscribers IS NULL AND in_payload IS NOT NULL AS was_filled,
       TRY_CAST(doc ->> 'has_wiki' AS BOOLEAN) AS has_wiki,
       TRY_CAST(doc ->> 'has_discussions' AS BOOLEAN) AS has_discussions,
       TRY_CAST(doc ->> '$.owner.id' AS BIGINT) AS owner_id,
       TRY_CAST(doc ->> '$.parent.id' AS BIGINT) AS parent_repo_id
FROM found f
