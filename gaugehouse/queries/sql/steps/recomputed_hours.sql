SELECT
    site_id, parameter, time_bucket(INTERVAL 1 HOUR, observed_at) AS hour_start,
    (
        sign(sum(value))
        * (((2000 * abs(sum(value)))::HUGEINT + count(value)) // (2 * count(value)))::BIGINT
        * 0.001
    )::DECIMAL(10, 3) AS avg_value,
    min(value) AS min_value,
    max(value) AS max_value,
    count(value)::INT AS sample_count
FROM readings
WHERE observed_at >= (SELECT as_of FROM clock) - INTERVAL 48 HOUR
GROUP BY ALL
