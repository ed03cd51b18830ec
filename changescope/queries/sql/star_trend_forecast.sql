WITH aged AS (
    SELECT github_repo_id, observed_date - (SELECT max(observed_date) FROM repo_observations) AS x, stars AS y
    FROM {{repo_days}}
),
fits AS (
    SELECT github_repo_id, count(*) AS n, sum(x) AS total_x, sum(y) AS total_y,
           if(n >= 7, (n * sum(x * y) - total_x * total_y) / (n * sum(x * x) - total_x * total_x), NULL) AS slope
    FROM aged WHERE x >= -90 AND y IS NOT NULL GROUP BY github_repo_id
)
SELECT github_repo_id, coalesce(n, 0) AS points, slope AS stars_per_day,
       (total_y + slope * (30 * n - total_x)) / n AS stars_in_30_days
FROM (SELECT DISTINCT github_repo_id FROM aged) LEFT JOIN fits USING (github_repo_id)
