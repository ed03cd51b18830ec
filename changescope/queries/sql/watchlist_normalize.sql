WITH named AS (SELECT *, trim(repo, ' ' || chr(9) || chr(10) || chr(13)) AS repo_full_name FROM watchlist)
SELECT repo_full_name, entry_no, coalesce(category, 'unclassified') AS category,
       coalesce(priority, 'normal') AS priority, notes, count(*) OVER (PARTITION BY repo_full_name) AS entry_count
FROM named
WHERE repo_full_name <> ''
QUALIFY entry_no = min(entry_no) OVER (PARTITION BY repo_full_name)
