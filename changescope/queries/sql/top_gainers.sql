SELECT row_number() OVER (ORDER BY stars_gained_in_month DESC, repo_full_name, github_repo_id) AS display_position,
       github_repo_id, repo_full_name, timeline_month, stars_gained_in_month
FROM (SELECT * FROM {{repo_timeline}} QUALIFY timeline_month = max(timeline_month) OVER ())
QUALIFY display_position <= 15
