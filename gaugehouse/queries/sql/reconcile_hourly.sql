SELECT
    site_id, parameter, hour_start,
    CASE
        WHEN s.sample_count IS NULL THEN 'missing'
        WHEN r.sample_count <> s.sample_count THEN 'count'
        WHEN (r.avg_value, r.min_value, r.max_value)
            IS DISTINCT FROM (s.avg_value, s.min_value, s.max_value) THEN 'statistics'
    END AS problem,
    r.sample_count AS raw_count, r.avg_value AS raw_avg,
    s.sample_count AS stored_count, s.avg_value AS stored_avg
FROM rollup_hourly AS r
LEFT JOIN agg_hourly AS s USING (site_id, parameter, hour_start)
WHERE problem IS NOT NULL
