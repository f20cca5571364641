WITH points AS (
    SELECT DISTINCT
        site_id, parameter,
        time_bucket(INTERVAL 15 MINUTE, observed_at)
            + unnest(range(7)) * INTERVAL 15 MINUTE AS grid_time
    FROM fact_telemetry
)
SELECT p.*, observed_at, value
FROM points AS p
ASOF JOIN fact_telemetry AS f
    ON p.site_id = f.site_id AND p.parameter = f.parameter AND grid_time >= observed_at
WHERE grid_time <= observed_at + INTERVAL 90 MINUTE
