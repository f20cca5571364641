SELECT
    site_id, parameter, region,
    count(observed_at) AS readings,
    count(value) AS valid_readings,
    min(observed_at) AS first_observed_at,
    max(observed_at) AS last_observed_at,
    if(readings = 0, 'never', if(valid_readings = 0, 'faulty', 'reporting')) AS coverage
FROM possible_series
LEFT JOIN fact_telemetry USING (site_id, parameter)
GROUP BY site_id, parameter, region
