SELECT row_number() OVER (ORDER BY pulse_week DESC, material_events DESC, stars_gained DESC, category NULLS LAST)
           AS display_position,
       pulse_week, category, repos_observed, stars_gained, releases, breaking_releases, repos_went_stale,
       repos_archived, repos_stale, avg_days_since_push, material_events, missing_observations
FROM {{category_pulse}}
QUALIFY pulse_week = max(pulse_week) OVER ()
