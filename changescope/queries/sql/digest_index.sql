SELECT detected_iso_year, detected_iso_week, count(*) AS entry_count FROM {{weekly_digest}} GROUP BY ALL
