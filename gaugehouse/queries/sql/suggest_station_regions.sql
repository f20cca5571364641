WITH best AS (
    SELECT d.site_id, neighbour_id, round(km, 6) AS distance_km, region AS neighbour_region
    FROM station_distances AS d
    JOIN dim_station AS n ON neighbour_id = n.site_id
    WHERE region <> 'Unknown' AND distance_km <= 50
    QUALIFY row_number() OVER (PARTITION BY d.site_id ORDER BY distance_km, neighbour_id) = 1
)
SELECT site_id, neighbour_id, distance_km, neighbour_region
FROM dim_station
LEFT JOIN best USING (site_id)
WHERE region = 'Unknown'
