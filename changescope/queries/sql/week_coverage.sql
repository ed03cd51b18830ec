SELECT date_trunc('week', observed_date)::DATE AS week_start, count(DISTINCT github_repo_id) AS repos,
       count(*) AS observations, count(DISTINCT observed_date) AS days_observed
FROM {{repo_days}}
GROUP BY ALL
