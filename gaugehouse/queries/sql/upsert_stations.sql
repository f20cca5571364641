SELECT
    s.*,
    coalesce(d.region, 'Unknown') AS region,
    (SELECT as_of FROM clock) AS updated_at,
    if(d.site_id IS NULL, 'inserted', 'updated') AS change
FROM seen_stations AS s
LEFT JOIN dim_station AS d ON s.site_id = d.site_id
UNION ALL BY NAME
SELECT *, 'kept' AS change FROM dim_station ANTI JOIN seen_stations USING (site_id)
