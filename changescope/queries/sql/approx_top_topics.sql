WITH monthly AS (
    SELECT date_trunc('month', observed_date)::DATE AS month_start, topics,
           count(*) OVER (PARTITION BY date_trunc('month', observed_date)) AS observations
    FROM repo_observations
)
SELECT month_start, topic, observations, count(*) AS approx_count
FROM (SELECT month_start, observations, unnest(list_distinct(topics)) AS topic FROM monthly)
GROUP BY month_start, topic, observations
HAVING count(*) * 50 >= observations
