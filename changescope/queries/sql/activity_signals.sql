WITH framed AS (
    SELECT github_repo_id, observed_date, repo_full_name, category, priority, stars, forks, open_issues,
           stars::BIGINT - lag(stars) OVER w AS stars_delta_day, row_number() OVER w AS n,
           (observed_date - pushed_on)::INTEGER AS days_since_push,
           stars::BIGINT - first_value(stars) OVER w7 AS gain7,
           stars::BIGINT - first_value(stars) OVER w90 AS gain90,
           nullif(observed_date - min(observed_date) OVER w7, 0) AS span7,
           nullif(observed_date - min(observed_date) OVER w90, 0) AS span90
    FROM {{chosen_days}}
    WINDOW w AS (PARTITION BY github_repo_id ORDER BY observed_date),
           w7 AS (PARTITION BY github_repo_id ORDER BY observed_date RANGE INTERVAL 7 DAYS PRECEDING),
           w90 AS (PARTITION BY github_repo_id ORDER BY observed_date RANGE INTERVAL 90 DAYS PRECEDING)
)
SELECT github_repo_id, observed_date, repo_full_name, category, priority, stars, forks, open_issues, stars_delta_day,
       n AS days_of_history,
       (round(if(n >= 7, gain7, NULL) * 1000 / span7)::BIGINT * 0.001)::DECIMAL(18, 3) AS stars_per_day_recent,
       (round(if(n >= 90, gain90, NULL) * 1000 / span90)::BIGINT * 0.001)::DECIMAL(18, 3) AS stars_per_day_baseline,
       n >= 7 AS has_velocity_history, n >= 90 AS has_baseline_history,
       n >= 90 AND gain90 * span90 > 0 AND gain7 * span90 > 3 * gain90 * span7 AS is_star_spike,
       days_since_push, days_since_push >= 180 AS is_stale,
       CASE WHEN n < 7 THEN format('insufficient history: {} of 7 days', n)
            WHEN n < 90 THEN format('no baseline: {} of 90 days', n) END AS velocity_caveat
FROM framed
