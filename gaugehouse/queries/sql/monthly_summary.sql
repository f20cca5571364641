SELECT
    site_id, parameter, date_trunc('month', day_local)::DATE AS month_start, count(*)::INT AS days,
    (
        sign(sum(weighted))
        * (
            ((2000 * abs(sum(weighted)))::HUGEINT + sum(d.sample_count))
            // (2 * sum(d.sample_count))
        )::BIGINT
        * 0.001
    )::DECIMAL(10, 3) AS avg_value,
    min(d.min_value) AS min_value,
    max(d.max_value) AS max_value,
    first(day_local ORDER BY d.max_value DESC, day_local) FILTER (d.max_value NOTNULL) AS max_day,
    sum(d.sample_count)::BIGINT AS sample_count
FROM (SELECT *, avg_value::DECIMAL(25, 3) * sample_count AS weighted FROM agg_daily) AS d
WHERE d.avg_value IS NOT NULL AND d.sample_count > 0
GROUP BY ALL
