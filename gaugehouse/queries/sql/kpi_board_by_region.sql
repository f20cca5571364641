WITH marked AS (
    SELECT
        *,
        parameter = 'temperature' AS thermometer,
        observed_at = max(observed_at) OVER (PARTITION BY region, parameter) AS newest
    FROM board_slices
)
SELECT
    region,
    avg(value) FILTER (thermometer AND newest) AS latest_temperature,
    count(*) FILTER (thermometer AND station_status = 'Active') AS active_stations,
    count(*) FILTER (thermometer AND station_status <> 'Active') AS offline_stations,
    first(site_name ORDER BY value DESC, lower(site_name), site_name)
        FILTER (thermometer AND newest AND value IS NOT NULL) AS hottest_location,
    max(observed_at_manila) FILTER (thermometer) AS last_observation_manila,
    avg(value) FILTER (parameter = 'rainfall' AND newest) AS latest_rainfall
FROM marked
GROUP BY region
