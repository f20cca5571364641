WITH vectors AS (
    SELECT
        site_id, timezone('Asia/Manila', observed_at)::DATE AS day_local,
        avg(sin(radians(value))) AS east, avg(cos(radians(value))) AS north, count(*) AS n
    FROM fact_telemetry
    WHERE parameter = 'wind-direction' AND value BETWEEN 0 AND 360
    GROUP BY ALL
), measured AS (
    SELECT *, round(sqrt(east * east + north * north), 9) AS steadiness FROM vectors
)
SELECT
    site_id, day_local,
    if(steadiness < 0.001, NULL, round((degrees(atan2(east, north)) + 360) % 360, 9) % 360)
        AS direction,
    steadiness,
    n::INT AS sample_count
FROM measured
