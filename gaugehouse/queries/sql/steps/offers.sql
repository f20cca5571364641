SELECT site_id, observed_at, parameter, value, unit, ingested_at
FROM dedupe_readings
QUALIFY batch_id = min(batch_id) OVER (PARTITION BY site_id, observed_at, parameter)
