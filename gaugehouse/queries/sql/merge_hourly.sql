SELECT r.*, if(s.sample_count IS NULL, 'inserted', 'replaced') AS change
FROM recomputed_hours AS r
LEFT JOIN agg_hourly AS s USING (site_id, parameter, hour_start)
UNION ALL BY NAME
SELECT *, 'kept' AS change
FROM agg_hourly
ANTI JOIN recomputed_hours USING (site_id, parameter, hour_start)
