WITH states AS (
    SELECT *, struct_pack(api_full_name, license_spdx, is_archived, is_disabled, is_fork, default_branch,
                          description, homepage, primary_language, category, priority, topics) AS state
    FROM {{chosen_days}}
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY github_repo_id ORDER BY observed_date)
            - row_number() OVER (PARTITION BY github_repo_id, state ORDER BY observed_date) AS island
    FROM states
),
periods AS (
    SELECT github_repo_id, state, min(observed_date) AS valid_from, max(observed_date) AS last_observed_date,
           count(*) AS days_observed_in_state, min(repo_full_name) AS repo_full_name, min(repo_owner) AS repo_owner,
           min(repo_name) AS repo_name, min(repo_created_at) AS repo_created_at, max(repo_pushed_at) AS repo_pushed_at
    FROM islands
    GROUP BY github_repo_id, state, island
)
SELECT github_repo_id, row_number() OVER w AS state_sequence, valid_from, lead(valid_from) OVER w - 1 AS valid_to,
       last_observed_date, days_observed_in_state, lag(valid_from) OVER w IS NULL AS is_initial_state,
       lead(valid_from) OVER w IS NULL AS is_current_state, repo_full_name, repo_owner, repo_name, state.*,
       repo_created_at, repo_pushed_at
FROM periods
WINDOW w AS (PARTITION BY github_repo_id ORDER BY valid_from)
