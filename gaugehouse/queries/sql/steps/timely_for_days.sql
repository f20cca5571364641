SELECT *
FROM fact_telemetry
WHERE observed_at BETWEEN ingested_at - 40 * INTERVAL 24 HOUR AND ingested_at
