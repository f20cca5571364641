WITH sealed AS (
    SELECT *, 'sealed' AS change
    FROM agg_daily
    SEMI JOIN recomputed_days USING (site_id, parameter, day_local)
    WHERE day_local::TIMESTAMP AT TIME ZONE 'Asia/Manila'
        < (SELECT as_of FROM clock) - INTERVAL 48 HOUR
)
SELECT * FROM sealed
UNION ALL BY NAME
SELECT *
FROM merge_daily
ANTI JOIN sealed USING (site_id, parameter, day_local)
WHERE change <> 'kept'
