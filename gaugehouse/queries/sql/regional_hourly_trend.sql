SELECT
    region, parameter, hour_start, count(*) AS stations,
    (
        sign(sum(avg_value))
        * (((2000 * abs(sum(avg_value)))::HUGEINT + count(*)) // (2 * count(*)))::BIGINT
        * 0.001
    )::DECIMAL(10, 3) AS avg_value,
    min(min_value) AS min_value,
    max(max_value) AS max_value,
    sum(sample_count)::BIGINT AS sample_count
FROM agg_hourly
JOIN dim_station USING (site_id)
WHERE avg_value IS NOT NULL AND sample_count > 0
GROUP BY ALL
