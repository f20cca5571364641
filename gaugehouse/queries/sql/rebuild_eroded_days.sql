WITH summed AS (
    SELECT
        site_id, parameter, timezone('Asia/Manila', hour_start)::DATE AS day_local,
        (1000 * sum(avg_value::DECIMAL(25, 3) * sample_count))::HUGEINT AS total,
        sum(sample_count)::BIGINT AS n,
        min(min_value) AS low,
        max(max_value) AS high
    FROM agg_hourly
    WHERE avg_value IS NOT NULL AND sample_count > 0
    GROUP BY ALL
)
SELECT
    site_id, parameter, day_local,
    (sign(total) * ((2 * abs(total) + n) // (2 * n))::BIGINT * 0.001)::DECIMAL(10, 3) AS avg_value,
    low AS min_value, high AS max_value, n AS sample_count, d.sample_count AS stored_count
FROM summed
LEFT JOIN agg_daily AS d USING (site_id, parameter, day_local)
WHERE n > coalesce(d.sample_count, 0)
