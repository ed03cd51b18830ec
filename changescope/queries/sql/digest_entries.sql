WITH worded AS (
    SELECT *, CASE change_type WHEN 'unarchived' THEN 'un-archived' WHEN 'license_changed' THEN 'licence changed'
                   WHEN 'release_unclassified' THEN 'release (unclassified tag)'
                   ELSE replace(change_type, '_', ' ') END AS wording
    FROM {{weekly_digest}}
),
headed AS (
    SELECT *, if(event_count > 1, format('{} {}s', event_count, wording), wording)
              || CASE WHEN change_type IN ('went_stale', 'star_spike') OR after_value IS NULL THEN ''
                      WHEN before_value IS NULL THEN format(' → `{}`', after_value)
                      ELSE format(' `{}` → `{}`', before_value, after_value) END AS headline
    FROM worded
),
proof AS (
    SELECT detected_week, github_repo_id, change_type,
           string_agg(evidence_line, '  ' || chr(10) ORDER BY line_no) AS lines
    FROM {{digest_evidence_lines}} GROUP BY ALL
)
SELECT strftime(detected_week, '%G-W%V') AS week_label, digest_rank, detected_week, github_repo_id, change_type,
       materiality, headline,
       concat_ws('  ' || chr(10), format('**{}** — {}', repo_full_name, headline), lines,
                 format('<sub>{} · {} priority · detected {}</sub>', coalesce(category, 'None'),
                        coalesce(priority, 'None'), detected_at::VARCHAR)) AS markdown
FROM headed LEFT JOIN proof USING (detected_week, github_repo_id, change_type)
