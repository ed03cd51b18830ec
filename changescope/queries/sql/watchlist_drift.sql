WITH logged AS (
    SELECT repo_full_name, observed_date, category, priority FROM repo_observations
    QUALIFY row_number() OVER (PARTITION BY repo_full_name ORDER BY observed_date DESC, id DESC) = 1
)
SELECT repo_full_name,
       CASE WHEN l.observed_date IS NULL THEN 'never_observed'
            WHEN w.entry_no IS NULL THEN 'dropped'
            WHEN w.category = l.category AND w.priority = l.priority THEN 'in_step'
            ELSE 'settings_changed' END AS status,
       w.category AS listed_category, w.priority AS listed_priority, l.observed_date AS last_observed_date,
       l.category AS logged_category, l.priority AS logged_priority
FROM {{watchlist_normalize}} w FULL JOIN logged l USING (repo_full_name)
