SELECT *
FROM fact_telemetry
WHERE observed_at BETWEEN ingested_at - INTERVAL 48 HOUR AND ingested_at
