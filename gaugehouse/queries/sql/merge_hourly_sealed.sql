WITH sealed AS (
    SELECT *, 'sealed' AS change
    FROM agg_hourly
    SEMI JOIN recomputed_hours USING (site_id, parameter, hour_start)
    WHERE hour_start < (SELECT as_of FROM clock) - INTERVAL 48 HOUR
)
SELECT * FROM sealed
UNION ALL BY NAME
SELECT *
FROM merge_hourly
ANTI JOIN sealed USING (site_id, parameter, hour_start)
WHERE change <> 'kept'
