WITH writes AS {{latest_writes}},
known AS (SELECT repo_full_name, observed_date, min(id) AS id FROM repo_observations GROUP BY ALL)
SELECT *, 'kept' AS action FROM repo_observations ANTI JOIN writes USING (repo_full_name, observed_date)
UNION ALL BY NAME
SELECT w.* EXCLUDE (landing_id), if(k.id IS NULL, 'inserted', 'updated') AS action,
       coalesce(k.id, (SELECT coalesce(max(id), 0) FROM repo_observations) + row_number() OVER (ORDER BY landing_id))
           AS id
FROM writes w LEFT JOIN known k USING (repo_full_name, observed_date)
