WITH entries AS {{weekly_event_groups}}
SELECT detected_week, github_repo_id, a.repo_full_name, a.detected_at AS archived_on, m.detected_at AS released_on,
       m.after_value AS release_tag
FROM entries a JOIN entries m USING (detected_week, github_repo_id)
WHERE a.change_type = 'archived' AND m.change_type = 'major_release'
