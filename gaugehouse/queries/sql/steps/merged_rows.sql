-- The rows of the five changing tables after a load's merges, and whether it then expires them.
SELECT *
FROM (
    SELECT 'fact_telemetry', site_id, parameter, value, NULL,
        observed_at < (SELECT oldest_reading FROM cutoffs)
    FROM readings
    UNION ALL
    SELECT 'agg_hourly', site_id, parameter, avg_value, sample_count,
        hour_start < (SELECT oldest_hour FROM cutoffs)
    FROM merge_hourly
    UNION ALL
    SELECT 'agg_daily', site_id, parameter, avg_value, sample_count,
        day_local < (SELECT oldest_day FROM cutoffs)
    FROM merge_daily
    UNION ALL
    SELECT 'fact_latest', site_id, parameter, value, NULL, false FROM merge_latest
    UNION ALL
    SELECT 'dim_station', site_id, NULL, NULL, NULL, false FROM upsert_stations
) AS t (table_name, site_id, parameter, value, sample_count, expired)
