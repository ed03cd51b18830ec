WITH tries AS (
    SELECT *,
           max(CASE status WHEN 'ok' THEN 3 WHEN 'skipped' THEN 1 ELSE 2 END) OVER (PARTITION BY run_id, repo) AS best
    FROM fetch_outcomes ANTI JOIN collection_runs USING (run_id)
)
SELECT run_id, false AS is_new, * EXCLUDE (run_id, notes) FROM collection_runs
UNION ALL
SELECT run_id, true, min(started_at), max(finished_at), min(collector_version), count(DISTINCT repo)::INTEGER,
       (count(DISTINCT repo) FILTER (best = 3))::INTEGER, (count(DISTINCT repo) FILTER (best = 2))::INTEGER,
       (count(DISTINCT repo) FILTER (best = 1))::INTEGER, bool_or(status = 'skipped'), min(remaining)
FROM tries
GROUP BY run_id
