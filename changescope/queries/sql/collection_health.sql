SELECT pulse_week, sum(missing_observations)::BIGINT AS missing_observations,
       sum(repos_with_gaps)::BIGINT AS repos_with_gaps
FROM {{category_pulse}}
GROUP BY pulse_week
