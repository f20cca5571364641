WITH lost AS (
    SELECT
        table_name,
        if(site_id NOT IN (SELECT site_id FROM dim_station), site_id, NULL) AS site,
        if(parameter NOT IN (SELECT parameter_code FROM dim_parameter), parameter, NULL) AS code
    FROM (
        SELECT table_name, site_id, parameter FROM child_rows
        UNION ALL
        SELECT 'staged_readings', site_id, parameter FROM staged_readings
    )
)
SELECT
    table_name, 'site_id' AS column_name, count(*) AS checked_rows, count(site) AS orphan_rows,
    count(DISTINCT site) AS missing_keys, min(site)::VARCHAR AS first_missing
FROM lost
GROUP BY table_name
UNION ALL
SELECT table_name, 'parameter', count(*), count(code), count(DISTINCT code), min(code)
FROM lost
GROUP BY table_name
