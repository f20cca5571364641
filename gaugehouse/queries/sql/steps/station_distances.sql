-- Stations more than half a degree apart in latitude are over 50 km from each other.
WITH placed AS (
    SELECT * FROM dim_station WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT
    a.site_id,
    b.site_id AS neighbour_id,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * sin(radians(b.longitude - a.longitude) / 2) ^ 2
    ))) AS km
FROM placed AS a
JOIN placed AS b ON b.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5
WHERE a.site_id <> b.site_id
