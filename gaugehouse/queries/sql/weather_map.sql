-- Grid points more than 0.3 degrees of latitude from a station are over 25 km from it.
WITH active AS (
    SELECT *, unnest(range((10 * latitude)::INT - 4, (10 * latitude)::INT + 5))::INT AS lat_tenths
    FROM latest_view
    WHERE station_status = 'Active' AND parameter <> 'wind-direction'
        AND abs(latitude) <= 90 AND abs(longitude) <= 180
), measured AS (
    SELECT *, 2 * 6371 * asin(least(1, sqrt(
        sin(radians(lat_tenths / 10 - latitude) / 2) ^ 2
        + cos(radians(latitude)) * cos(radians(lat_tenths / 10))
        * sin(radians(lon_tenths / 10 - longitude) / 2) ^ 2
    ))) AS km
    FROM active, (SELECT range::INT AS lon_tenths FROM range(-1800, 1800))
    WHERE abs(lat_tenths) <= 900
)
SELECT
    parameter, lat_tenths, lon_tenths,
    count(*) AS stations,
    sum(value / greatest(km, 1) ^ 2) / sum(1 / greatest(km, 1) ^ 2) AS value
FROM measured
WHERE round(km, 6) <= 25
GROUP BY ALL
