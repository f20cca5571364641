SELECT site_id, parameter, observed_at, value, unit, ingested_at
FROM fact_telemetry
QUALIFY observed_at = max(observed_at) OVER (PARTITION BY site_id, parameter)
