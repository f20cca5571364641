-- The standard measures in feed order, with their aliases and units.
SELECT *
FROM (VALUES
    (0, 'rainfall', 'accumulated_rain_1h', 'mm'),
    (1, 'temperature', 'currentTemp', '°C'),
    (2, 'heat-index', 'heat_index', '°C'),
    (3, 'humidity', NULL, '%'),
    (4, 'pressure', 'currentPres', 'hPa'),
    (5, 'wind-speed', 'wind_speed', 'm/s'),
    (6, 'wind-direction', 'wind_direction', '°')
) AS m (feed_order, code, other_name, standard_unit)
