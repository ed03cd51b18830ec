WITH facts AS (
    SELECT *, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS blank,
           regexp_split_to_array(nullif(trim(evidence ->> 'matched_text', blank), ''), '[\r\n]')[1] AS first_line,
           trim(ltrim(first_line, '#'), blank) AS line
    FROM {{weekly_event_groups}}
),
texts AS (
    SELECT detected_week, github_repo_id, change_type, list_filter(CASE
        WHEN change_type = 'breaking_release' THEN [
            '> ' || if(left(line, 2) IN ('- ', '* ', '+ '), trim(substr(line, 3), blank), line),
            '<sub>matched: `' || (evidence ->> 'breaking_markers') || '`</sub>']
        WHEN change_type LIKE '%release%' THEN ['<sub>published ' || left(evidence ->> 'published_at', 10) || '</sub>']
        WHEN change_type = 'went_stale' THEN [
            '<sub>' || (evidence ->> 'days_since_push') || ' days since last push (threshold 180)</sub>']
        WHEN change_type = 'star_spike' THEN [
            '<sub>' || (evidence ->> 'stars_per_day_recent')::DOUBLE || '/day recent vs '
            || (evidence ->> 'stars_per_day_baseline')::DOUBLE || '/day baseline ('
            || (evidence ->> 'multiple')::DOUBLE || '×)</sub>']
        END, lambda item: item IS NOT NULL) AS lines
    FROM facts
)
SELECT detected_week, github_repo_id, change_type, generate_subscripts(lines, 1)::INTEGER AS line_no,
       unnest(lines) AS evidence_line
FROM texts
