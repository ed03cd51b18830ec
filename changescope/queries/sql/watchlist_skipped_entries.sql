SELECT w.entry_no, w.repo, if(n.entry_no IS NULL, 'nameless', 'duplicate') AS reason, n.entry_no AS kept_entry_no
FROM watchlist w
LEFT JOIN {{watchlist_normalize}} n ON n.repo_full_name = trim(w.repo, ' ' || chr(9) || chr(10) || chr(13))
WHERE n.entry_no IS DISTINCT FROM w.entry_no
