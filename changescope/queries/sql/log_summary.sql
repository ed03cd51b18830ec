SELECT count(*) AS observations, count(DISTINCT repo_full_name) AS repos, min(observed_date) AS first_date,
       max(observed_date) AS last_date, (SELECT count(*) FROM collection_runs) AS collection_runs
FROM repo_observations
