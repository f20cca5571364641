SELECT
    reading_id, site_id, parameter, observed_at, value,
    CASE
        WHEN late < 0 THEN 'future'
        WHEN late <= 48 * 3600e6 THEN 'all_tables'
        WHEN late <= 40 * 86400e6 THEN 'daily_and_snapshot'
        ELSE 'snapshot_only'
    END AS tier,
    floor(late / 1e6)::BIGINT AS late_seconds
FROM (SELECT *, epoch_us(ingested_at) - epoch_us(observed_at) AS late FROM fact_telemetry)
