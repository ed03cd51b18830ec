WITH entries AS {{digest_entries}},
issues AS (
    SELECT e.*, c.*, g.missing_observations, g.repos_with_gaps, g.dates_with_gaps,
           (SELECT max(observed_date) FROM repo_observations) AS rendered_on
    FROM (SELECT week_label, detected_week, count(*) AS entry_count FROM entries GROUP BY ALL) e
    JOIN {{week_coverage}} c ON c.week_start = e.detected_week
    LEFT JOIN (SELECT * FROM {{gap_summary}} WHERE grain = 'week') g ON g.period_start = e.detected_week
),
parts(week_label, place, paragraph) AS (
    SELECT week_label, -3, '# Digest · ' || week_label || if(rendered_on < week_start + 7, ' (in progress)', '')
    FROM issues
    UNION ALL
    SELECT week_label, -2, concat('Week of ', week_start, ' to ', week_start + 6, '.', if(rendered_on < week_start + 7,
           concat(' **Partial** — rendered ', rendered_on, ', before the week ended. ',
                  'Re-rendered daily until complete.'), ''))
    FROM issues
    UNION ALL
    SELECT week_label, -1, format('> **Coverage gap.** {} observation(s) missing across {} repo(s) on {} day(s). ',
                                  missing_observations, repos_with_gaps, dates_with_gaps)
                           || 'Changes in those repos on those days may not appear here.'
    FROM issues WHERE missing_observations > 0
    UNION ALL
    SELECT week_label, 2 * min(digest_rank) - 1, '## ' || upper(left(materiality, 1)) || substr(materiality, 2)
    FROM entries GROUP BY week_label, materiality
    UNION ALL
    SELECT week_label, 2 * digest_rank, markdown FROM entries
    UNION ALL
    SELECT week_label, 2 * entry_count + 1, '---' FROM issues
    UNION ALL
    SELECT week_label, 2 * entry_count + 2,
           format('<sub>{} repos watched · {} observations over {} day(s) · {} change(s) above threshold · ',
                  repos, observations, days_observed, entry_count)
           || 'ranked by materiality, adjusted for repo priority and staleness</sub>'
    FROM issues
)
SELECT week_label, row_number() OVER (PARTITION BY week_label ORDER BY place) AS paragraph_no, paragraph FROM parts
