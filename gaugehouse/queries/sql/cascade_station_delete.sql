WITH marked AS (
    SELECT
        *,
        site_id IN (SELECT site_id FROM station_removals JOIN dim_station USING (site_id)) AS gone
    FROM (
        SELECT table_name, site_id FROM child_rows
        UNION ALL
        SELECT 'dim_station', site_id FROM dim_station
    )
)
SELECT
    table_name,
    count(*) FILTER (gone) AS deleted_rows,
    count(*) FILTER (NOT gone) AS kept_rows,
    count(DISTINCT site_id) FILTER (gone) AS deleted_stations,
    count(DISTINCT site_id) FILTER (NOT gone) AS kept_stations
FROM marked
GROUP BY ALL
