SELECT site_id, parameter, observed_at, value, unit, ingested_at
FROM readings
WHERE ingested_at >= (SELECT as_of FROM clock) - INTERVAL 2 HOUR
QUALIFY observed_at = max(observed_at) OVER (PARTITION BY site_id, parameter)
