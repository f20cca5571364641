WITH silences AS (
    SELECT
        site_id, parameter, observed_at AS gap_start,
        lead(observed_at) OVER (PARTITION BY site_id, parameter ORDER BY observed_at) AS gap_end,
        epoch_us(coalesce(gap_end, (SELECT as_of FROM clock))) - epoch_us(observed_at) AS micros
    FROM fact_telemetry
    WHERE observed_at <= (SELECT as_of FROM clock)
)
SELECT * EXCLUDE (micros), micros // 1000000 AS gap_seconds FROM silences WHERE micros > 5400e6
