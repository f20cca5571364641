SELECT
    as_of - INTERVAL 48 HOUR AS oldest_reading,
    as_of - 30 * INTERVAL 24 HOUR AS oldest_hour,
    (as_of AT TIME ZONE 'UTC')::DATE - 365 AS oldest_day
FROM clock
