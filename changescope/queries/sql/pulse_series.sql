SELECT pulse_week, category, material_events, stars_gained,
       row_number() OVER (ORDER BY pulse_week, category NULLS LAST) AS display_position
FROM {{category_pulse}}
