SELECT
    region,
    day_local,
    (row_number() OVER (
        PARTITION BY region, day_local ORDER BY max_value DESC, lower(site_name), site_id
    ))::INT AS place,
    site_id, site_name, max_value
FROM agg_daily
JOIN dim_station USING (site_id)
WHERE parameter = 'temperature' AND max_value IS NOT NULL
QUALIFY place <= 3
