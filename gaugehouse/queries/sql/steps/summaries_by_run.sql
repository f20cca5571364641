-- The sample count of every summary after each run: what the last run to recompute it found.
WITH recomputed AS (
    SELECT
        run, 'hourly' AS grain, site_id, parameter,
        time_bucket(INTERVAL 1 HOUR, observed_at)::VARCHAR AS bucket, count(value) AS samples
    FROM readings_by_run
    WHERE NOT expired
    GROUP BY ALL
    UNION ALL
    SELECT
        run, 'daily', site_id, parameter,
        timezone('Asia/Manila', observed_at)::DATE::VARCHAR, count(value)
    FROM readings_by_run
    WHERE observed_at >= as_of - 40 * INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT p.run, grain, site_id, parameter, bucket, max_by(samples, r.run) AS samples
FROM recomputed AS r
JOIN polls AS p ON r.run <= p.run
GROUP BY ALL
