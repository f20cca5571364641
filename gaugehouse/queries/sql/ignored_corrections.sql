SELECT
    d.batch_id, site_id, observed_at, parameter,
    d.value AS offered_value,
    if(reading_id IS NULL, o.value, f.value) AS kept_value,
    if(reading_id IS NULL, 'staged', 'stored') AS kept_from
FROM dedupe_readings AS d
JOIN offers AS o USING (site_id, observed_at, parameter)
LEFT JOIN fact_telemetry AS f USING (site_id, observed_at, parameter)
WHERE offered_value IS DISTINCT FROM kept_value
