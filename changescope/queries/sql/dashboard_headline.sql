SELECT count(*) AS repos_watched, max(days_tracked) AS days_of_history,
       coalesce(sum(total_change_events), 0)::BIGINT AS change_events,
       coalesce(sum(material_change_events), 0)::BIGINT AS material_events,
       count(*) FILTER (is_stale) AS stale_repos, count(*) FILTER (is_archived) AS archived_repos
FROM {{repo_dimension}}
