SELECT
    table_name, site_id,
    count(*) FILTER (expired) AS deleted_rows,
    count(*) FILTER (NOT expired) AS kept_rows
FROM (
    SELECT 'fact_telemetry', site_id, observed_at < (SELECT oldest_reading FROM cutoffs)
    FROM fact_telemetry
    UNION ALL
    SELECT 'agg_hourly', site_id, hour_start < (SELECT oldest_hour FROM cutoffs) FROM agg_hourly
    UNION ALL
    SELECT 'agg_daily', site_id, day_local < (SELECT oldest_day FROM cutoffs) FROM agg_daily
) AS t (table_name, site_id, expired)
GROUP BY ALL
