SELECT site_id, observed_at, parameter, batch_id, value, unit, ingested_at
FROM storable
WHERE observed_at BETWEEN ingested_at - INTERVAL 48 HOUR AND ingested_at
QUALIFY 1 = row_number() OVER (
    PARTITION BY site_id, observed_at, parameter ORDER BY batch_id, arrival_id DESC
)
