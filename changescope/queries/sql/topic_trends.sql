WITH steps AS (
    SELECT github_repo_id, date_trunc('week', observed_date)::DATE AS week_start, topic_set,
           coalesce(lag(topic_set) OVER w, topic_set) AS earlier, stars::BIGINT - lag(stars) OVER w AS gained
    FROM {{chosen_days}}
    WINDOW w AS (PARTITION BY github_repo_id ORDER BY observed_date)
),
mentions AS (SELECT *, unnest(list_distinct(topic_set || earlier)) AS topic FROM steps)
SELECT week_start, topic, count(DISTINCT github_repo_id) FILTER (list_contains(topic_set, topic)) AS repos,
       count(*) FILTER (NOT list_contains(earlier, topic)) AS adoptions,
       count(*) FILTER (NOT list_contains(topic_set, topic)) AS drops,
       coalesce(sum(gained) FILTER (list_contains(topic_set, topic)), 0)::BIGINT AS stars_gained
FROM mentions
GROUP BY week_start, topic
