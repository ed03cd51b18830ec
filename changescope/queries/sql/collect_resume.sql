WITH dated AS (SELECT repo, status, make_timestamp(epoch_us(started_at))::DATE AS started_on FROM fetch_outcomes),
today AS (SELECT * FROM dated WHERE started_on = (SELECT max(started_on) FROM dated)),
listed AS (SELECT *, (SELECT max(started_on) FROM dated) AS collection_date FROM {{watchlist_normalize}})
SELECT w.repo_full_name, collection_date, entry_no, w.category, w.priority,
       CASE WHEN w.repo_full_name IN (SELECT repo FROM today WHERE status = 'ok') THEN 'payload_lost'
            WHEN w.repo_full_name IN (SELECT repo FROM today WHERE status <> 'skipped') THEN 'failed'
            WHEN w.repo_full_name IN (SELECT repo FROM today) THEN 'skipped' ELSE 'not_reached' END AS pending_reason
FROM listed w ANTI JOIN {{merged_log}} m ON m.repo_full_name = w.repo_full_name AND m.observed_date = collection_date
WHERE collection_date IS NOT NULL AND w.repo_full_name NOT IN (SELECT repo FROM today WHERE status = 'not_found')
