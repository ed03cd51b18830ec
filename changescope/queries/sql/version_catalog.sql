WITH tags AS (SELECT DISTINCT latest_release_tag AS tag FROM repo_observations WHERE latest_release_tag IS NOT NULL),
cuts AS (
    SELECT tag, cut, left(tag, cut) AS front, substr(tag, cut + 1) AS rest
    FROM (SELECT tag, unnest(range(length(tag))) AS cut FROM tags)
),
cores AS (
    SELECT tag, arg_min(front, cut) AS head,
           string_split(regexp_extract(arg_min(rest, cut), '^\d+\.\d+\.\d+'), '.') AS parts
    FROM cuts
    WHERE NOT regexp_matches(front, '\d$') AND regexp_matches(rest, '^\d+\.\d+\.\d+')
      AND NOT regexp_matches(regexp_replace(rest, '^\d+\.\d+\.\d+', ''), '\d+\.\d+\.\d+')
    GROUP BY tag
),
parsed AS (
    SELECT tag, head, list_transform(parts, lambda part: TRY_CAST(part AS INTEGER)) AS numbers,
           regexp_matches(tag, '(^|\D)(19|20)\d\d[.-]\d\d?[.-]\d\d?($|\D)') AS is_calver_tag
    FROM tags LEFT JOIN cores USING (tag)
),
usable AS (SELECT *, if(NOT is_calver_tag AND list_count(numbers) = 3, numbers, NULL) AS version FROM parsed)
SELECT tag, is_calver_tag, version[1] AS major, version[2] AS minor, version[3] AS patch,
       coalesce(regexp_replace(head, '[vV]$', ''), tag) AS tag_prefix,
       nullif(regexp_extract(tag, '\d+\.\d+\.\d+-((alpha|beta|rc|pre|dev|canary|next|snapshot)[0-9A-Za-z.-]*)', 1), '')
           AS prerelease_label
FROM usable
