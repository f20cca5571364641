WITH linked AS (
    SELECT
        *,
        count(value) OVER series AS good_so_far,
        lag(value) OVER series AS value_before,
        lead(observed_at) OVER series AS time_after
    FROM fact_telemetry
    WINDOW series AS (PARTITION BY site_id, parameter ORDER BY observed_at)
)
SELECT
    site_id, parameter,
    min(observed_at) AS started_at,
    max(observed_at) AS ended_at,
    count(*) AS readings,
    arg_max_null(time_after, observed_at) AS recovered_at,
    arg_min_null(value_before, observed_at) AS last_good_value
FROM linked
WHERE value IS NULL
GROUP BY site_id, parameter, good_so_far
