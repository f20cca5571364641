WITH RECURSIVE links AS (
    SELECT site_id, neighbour_id FROM station_distances WHERE km <= 0.5
), reached (site_id, member) AS (
    SELECT site_id, site_id FROM dim_station
    UNION
    SELECT reached.site_id, neighbour_id FROM reached JOIN links ON member = links.site_id
)
SELECT
    site_id,
    min(member) AS group_id,
    count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.site_id = reached.site_id) AS neighbours
FROM reached
GROUP BY site_id
