-- The rows of the fact and summary tables, each with its day and its measurement.
SELECT *
FROM (
    SELECT 'fact_telemetry', site_id, parameter, timezone('UTC', observed_at)::DATE, value
    FROM fact_telemetry
    UNION ALL
    SELECT 'fact_latest', site_id, parameter, timezone('UTC', observed_at)::DATE, value
    FROM fact_latest
    UNION ALL
    SELECT 'agg_hourly', site_id, parameter, timezone('UTC', hour_start)::DATE, avg_value
    FROM agg_hourly
    UNION ALL
    SELECT 'agg_daily', site_id, parameter, day_local, avg_value FROM agg_daily
) AS t (table_name, site_id, parameter, day, value)
