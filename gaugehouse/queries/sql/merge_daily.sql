SELECT r.*, if(s.sample_count IS NULL, 'inserted', 'replaced') AS change
FROM recomputed_days AS r
LEFT JOIN agg_daily AS s USING (site_id, parameter, day_local)
UNION ALL BY NAME
SELECT *, 'kept' AS change
FROM agg_daily
ANTI JOIN recomputed_days USING (site_id, parameter, day_local)
