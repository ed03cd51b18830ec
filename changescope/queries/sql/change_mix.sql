SELECT change_type, materiality, count(*) AS event_count,
       row_number() OVER (ORDER BY count(*) DESC, change_type, materiality) AS display_position
FROM {{change_events}}
GROUP BY change_type, materiality
