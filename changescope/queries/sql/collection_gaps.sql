WITH runs AS {{stage_runs}},
flagged AS (
    SELECT *, missing_date IN (SELECT run_date FROM runs) AS collector_ran_that_day,
           missing_date IN (SELECT run_date FROM runs WHERE is_partial) AS run_was_partial,
           missing_date IN (SELECT run_date FROM runs WHERE is_incomplete) AS run_was_incomplete,
           missing_date IN (SELECT run_date FROM runs WHERE rate_limit_hit) AS run_hit_rate_limit
    FROM {{missing_days}}
)
SELECT *, CASE WHEN run_hit_rate_limit THEN 'rate_limit_reached' WHEN run_was_partial THEN 'repo_skipped_or_failed'
               WHEN run_was_incomplete THEN 'run_died_mid_flight' WHEN collector_ran_that_day THEN 'unexplained'
               ELSE 'collector_did_not_run' END AS gap_reason
FROM flagged
