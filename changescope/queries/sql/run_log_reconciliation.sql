WITH facts(calendar_date, observation, claim) AS (
    SELECT observed_date, id, NULL FROM repo_observations
    UNION ALL SELECT run_date, NULL, repos_succeeded FROM {{stage_runs}}
),
calendar(calendar_date) AS (
    SELECT unnest(generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY))::DATE FROM facts
),
days AS (
    SELECT calendar_date, count(observation) AS observations, count(claim) AS run_count,
           coalesce(sum(claim), 0)::BIGINT AS claimed_total, coalesce(max(claim), 0)::BIGINT AS claimed_max
    FROM calendar LEFT JOIN facts USING (calendar_date) GROUP BY calendar_date
)
SELECT *, CASE WHEN observations + run_count = 0 THEN 'no_run' WHEN observations < claimed_max THEN 'rows_missing'
               WHEN observations > claimed_total THEN 'rows_unclaimed' ELSE 'consistent' END AS status
FROM days
