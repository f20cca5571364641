WITH timed AS (
    SELECT *, epoch_us(observed_at) - (SELECT epoch_us(as_of) FROM clock) AS t FROM fact_telemetry
), covered AS (
    SELECT
        *,
        least(lead(t) OVER (PARTITION BY site_id, parameter ORDER BY t), t + 5400000000, 0)
            - greatest(t, -172800000000) AS micros
    FROM timed
)
SELECT
    site_id, parameter,
    sum(if(value IS NOT NULL AND micros > 0, micros, 0)) / 1e6 AS up_seconds,
    up_seconds / 172800 AS uptime
FROM covered
GROUP BY site_id, parameter
