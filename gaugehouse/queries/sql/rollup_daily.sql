SELECT
    site_id, parameter, timezone('Asia/Manila', observed_at)::DATE AS day_local,
    (
        sign(sum(value))
        * (((2000 * abs(sum(value)))::HUGEINT + count(value)) // (2 * count(value)))::BIGINT
        * 0.001
    )::DECIMAL(10, 3) AS avg_value,
    min(value) AS min_value,
    max(value) AS max_value,
    count(value)::INT AS sample_count
FROM readings
GROUP BY ALL
