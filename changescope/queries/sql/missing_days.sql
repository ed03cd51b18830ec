WITH days AS {{repo_days}},
repos AS (
    SELECT github_repo_id, min(repo_full_name) AS repo_full_name, min(category) AS category, min(priority) AS priority,
           min(observed_date) AS first_day, (SELECT max(observed_date) FROM repo_observations) AS last_day
    FROM days GROUP BY github_repo_id
),
expected AS (SELECT *, first_day + unnest(range(last_day - first_day + 1))::INTEGER AS observed_date FROM repos)
SELECT github_repo_id, observed_date AS missing_date, repo_full_name, category, priority
FROM expected ANTI JOIN days USING (github_repo_id, observed_date)
