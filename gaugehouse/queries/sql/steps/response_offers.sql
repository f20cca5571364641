SELECT
    site_id, observed_at, parameter, try_cast(value::VARCHAR AS DECIMAL(10, 3)) AS value, unit,
    (SELECT as_of FROM clock) AS ingested_at
FROM passed_readings
QUALIFY batch_id = min(batch_id) OVER (PARTITION BY site_id, observed_at, parameter)
