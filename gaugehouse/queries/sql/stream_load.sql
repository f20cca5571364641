WITH snapshot AS (
    SELECT site_id, parameter, observed_at, value
    FROM readings_by_run
    WHERE ingested_at >= as_of - INTERVAL 2 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY site_id, parameter ORDER BY run DESC, observed_at DESC
    ) = 1
), station_names AS (
    SELECT site_id, max_by(site_name, (ingested_at, batch_id, arrival_id)) AS site_name
    FROM storable
    GROUP BY site_id
), kept AS (
    SELECT *
    FROM (
        SELECT run, grain, site_id, parameter, samples FROM summaries_by_run
        UNION ALL
        SELECT run, 'raw', site_id, parameter, 0 FROM readings_by_run WHERE NOT expired
    )
    WHERE run = (SELECT max(run) FROM polls)
)
SELECT
    site_id, parameter, site_name, observed_at, value,
    count(*) FILTER (grain = 'raw') AS raw_rows,
    count(*) FILTER (grain = 'hourly') AS hourly_rows,
    sum(if(grain = 'hourly', samples, 0))::BIGINT AS hourly_samples,
    count(*) FILTER (grain = 'daily') AS daily_rows,
    sum(if(grain = 'daily', samples, 0))::BIGINT AS daily_samples
FROM snapshot
JOIN station_names USING (site_id)
LEFT JOIN kept USING (site_id, parameter)
GROUP BY ALL
