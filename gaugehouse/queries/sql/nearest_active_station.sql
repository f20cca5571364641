WITH active AS (
    SELECT site_id AS neighbour_id, value AS neighbour_value
    FROM fact_latest
    WHERE parameter = 'temperature' AND value IS NOT NULL
        AND observed_at >= (SELECT as_of FROM clock) - INTERVAL 90 MINUTE
), best AS (
    SELECT site_id, neighbour_id, round(km, 6) AS distance_km, neighbour_value
    FROM station_distances
    JOIN active USING (neighbour_id)
    WHERE distance_km <= 25
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY distance_km, neighbour_id) = 1
)
SELECT site_id, neighbour_id, distance_km, neighbour_value
FROM dim_station
LEFT JOIN best USING (site_id)
WHERE site_id NOT IN (SELECT neighbour_id FROM active)
