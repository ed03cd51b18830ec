SELECT * FROM {{log_summary}}
