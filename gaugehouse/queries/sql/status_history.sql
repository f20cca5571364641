WITH moments AS (
    SELECT TIMESTAMPTZ '2025-07-16 07:00:00+00' + n * INTERVAL 1 HOUR AS as_of
    FROM range(48) AS t (n)
), current AS (
    SELECT
        as_of, site_id, parameter,
        arg_max_null(value, observed_at) AS value,
        max(observed_at) >= as_of - INTERVAL 90 MINUTE AS fresh
    FROM fact_telemetry
    SEMI JOIN dim_station USING (site_id)
    JOIN moments ON ingested_at <= as_of
    GROUP BY as_of, site_id, parameter
)
SELECT
    as_of,
    parameter,
    count(value) FILTER (fresh) AS active_stations,
    count(value) FILTER (NOT fresh) AS stale_stations,
    (SELECT count(*) FROM dim_station) - count(value) AS offline_stations
FROM (SELECT as_of, unnest((SELECT codes FROM catalog_codes)) AS parameter FROM moments)
LEFT JOIN current USING (as_of, parameter)
GROUP BY as_of, parameter
