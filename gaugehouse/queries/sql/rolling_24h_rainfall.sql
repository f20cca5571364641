SELECT
    a.site_id, a.hour_start, a.avg_value AS rain_1h,
    sum(b.avg_value)::DECIMAL(20, 3) AS rain_24h,
    count(b.avg_value)::INT AS hours_with_data
FROM agg_hourly AS a
JOIN agg_hourly AS b USING (site_id, parameter)
WHERE parameter = 'rainfall'
    AND b.hour_start <= a.hour_start AND b.hour_start > a.hour_start - INTERVAL 24 HOUR
GROUP BY ALL
