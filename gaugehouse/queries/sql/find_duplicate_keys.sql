SELECT
    site_id, observed_at, parameter,
    count(*) AS staged_rows,
    count(DISTINCT arrival_id) AS arrivals,
    count(DISTINCT batch_id) AS batches,
    count(reading_id) > 0 AS already_stored
FROM staged_readings
LEFT JOIN fact_telemetry USING (site_id, observed_at, parameter)
WHERE site_id IS NOT NULL AND observed_at IS NOT NULL AND parameter IS NOT NULL
GROUP BY ALL
HAVING staged_rows > 1 OR already_stored
