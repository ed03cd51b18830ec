SELECT *, make_timestamp(epoch_us(started_at))::DATE AS run_date, finished_at IS NULL AS is_incomplete,
       greatest(repos_failed, repos_skipped) > 0 AS is_partial
FROM collection_runs
