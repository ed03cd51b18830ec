WITH grains AS (SELECT *, unnest(['week', 'week_category', 'repo', 'repo_month']) AS grain FROM {{missing_days}})
SELECT grain,
       CASE WHEN grain LIKE 'week%' THEN date_trunc('week', missing_date)::DATE
            WHEN grain = 'repo_month' THEN date_trunc('month', missing_date)::DATE END AS period_start,
       if(grain = 'week_category', g.category, NULL) AS category,
       if(grain LIKE 'repo%', g.github_repo_id, NULL) AS github_repo_id, count(*) AS missing_observations,
       count(DISTINCT g.github_repo_id) AS repos_with_gaps, count(DISTINCT missing_date) AS dates_with_gaps
FROM grains g
GROUP BY 1, 2, 3, 4
