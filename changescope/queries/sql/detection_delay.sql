WITH delays AS (
    SELECT date_trunc('week', observed_date)::DATE AS detected_week,
           (epoch_us(observed_at) - epoch_us(latest_release_published_at)) / 3600000000 AS delay
    FROM {{new_releases}}
),
weekly AS (
    SELECT detected_week, count(*) AS releases, count(delay) AS n, count(*) FILTER (delay > 24) AS over_24_hours,
           list(delay ORDER BY delay NULLS LAST) AS rising
    FROM delays GROUP BY detected_week
)
SELECT detected_week, releases, releases - n AS undated, over_24_hours, rising[ceil(n * 0.5)::BIGINT] AS median_hours,
       rising[ceil(n * 0.95)::BIGINT] AS p95_hours, rising[n] AS max_hours
FROM weekly
