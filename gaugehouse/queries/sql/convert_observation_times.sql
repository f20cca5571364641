SELECT
    record_id,
    clean_observed_at AS observed_at,
    wall_clock AS observed_at_manila,
    time_bucket(INTERVAL 1 HOUR, clean_observed_at) AS hour_start,
    wall_clock::DATE AS day_local
FROM cleaned_records
