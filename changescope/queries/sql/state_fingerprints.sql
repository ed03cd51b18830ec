WITH states AS (
    SELECT observation_id, struct_pack(api_full_name, license_spdx, is_archived, is_disabled, is_fork, default_branch,
                                       description, homepage, primary_language, category, priority, topics) AS state
    FROM {{staged_log}}
)
SELECT observation_id, sha256(to_json(state)::VARCHAR) AS state_hash, count(*) OVER same AS same_state_rows,
       min(observation_id) OVER same AS first_observation_id
FROM states
WINDOW same AS (PARTITION BY state)
