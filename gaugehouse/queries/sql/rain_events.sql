WITH wet AS (
    SELECT *, hour_start >= lag(hour_start) OVER station + INTERVAL 7 HOUR AS after_dry_spell
    FROM agg_hourly
    WHERE parameter = 'rainfall' AND avg_value > 0
    WINDOW station AS (PARTITION BY site_id ORDER BY hour_start)
), numbered AS (
    SELECT *, count(*) FILTER (after_dry_spell) OVER station AS storm
    FROM wet
    WINDOW station AS (PARTITION BY site_id ORDER BY hour_start)
)
SELECT
    site_id,
    min(hour_start) AS started_at,
    max(hour_start) + INTERVAL 1 HOUR AS ended_at,
    count(*)::INT AS wet_hours,
    sum(avg_value)::DECIMAL(20, 3) AS total_rain,
    max(avg_value) AS peak_rain,
    first(hour_start ORDER BY avg_value DESC, hour_start) AS peak_hour
FROM numbered
GROUP BY site_id, storm
