WITH delays AS (
    SELECT site_id, (epoch_us(ingested_at) - epoch_us(observed_at)) / 1e6 AS delay
    FROM fact_telemetry
), per_station AS (
    SELECT
        site_id,
        count(*) AS readings,
        count(*) FILTER (delay < 0) AS future_readings,
        count(*) FILTER (delay > 5400) AS stale_on_arrival,
        list(delay ORDER BY delay) FILTER (delay >= 0) AS sorted
    FROM delays
    GROUP BY site_id
)
SELECT
    * EXCLUDE (sorted),
    sorted[(len(sorted) + 1) // 2] AS median_seconds,
    sorted[(95 * len(sorted) + 99) // 100] AS p95_seconds,
    sorted[-1] AS max_seconds
FROM per_station
