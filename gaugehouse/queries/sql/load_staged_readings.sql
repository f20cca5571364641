-- readings := loaded_readings
SELECT
    (SELECT coalesce(max(run_id), 0) + 1 FROM etl_run) AS run_id,
    (SELECT as_of FROM clock) AS started_at,
    (SELECT as_of FROM clock) AS finished_at,
    'success' AS status,
    (SELECT count(*) FROM offers) AS rows_extracted,
    (SELECT count(*) FROM append_new_readings) AS rows_inserted,
    (SELECT count(*) FROM seen_stations) AS stations_upserted,
    format(
        'deleted_raw={} deleted_hourly={} deleted_daily={}',
        count(*) FILTER (table_name = 'fact_telemetry'),
        count(*) FILTER (table_name = 'agg_hourly'),
        count(*) FILTER (table_name = 'agg_daily')
    ) AS notes
FROM merged_rows
WHERE expired
