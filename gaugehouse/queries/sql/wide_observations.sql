SELECT
    site_id,
    observed_at,
    max(value) FILTER (parameter = 'rainfall') AS rainfall,
    max(value) FILTER (parameter = 'temperature') AS temperature,
    max(value) FILTER (parameter = 'heat-index') AS heat_index,
    max(value) FILTER (parameter = 'humidity') AS humidity,
    max(value) FILTER (parameter = 'pressure') AS pressure,
    max(value) FILTER (parameter = 'wind-speed') AS wind_speed,
    max(value) FILTER (parameter = 'wind-direction') AS wind_direction,
    count(*)::INT AS readings
FROM fact_telemetry
WHERE parameter IN (SELECT code FROM measures)
GROUP BY ALL
