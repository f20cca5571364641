SELECT
    p.as_of,
    rows_extracted,
    count(*) FILTER (ingested_at = p.as_of) AS rows_inserted,
    stations_upserted,
    count(*) FILTER (expired) AS deleted_raw,
    count(*) FILTER (NOT expired) AS raw_rows,
    (SELECT count(DISTINCT (site_id, parameter)) FROM poll_offers WHERE run <= p.run)
        AS latest_rows,
    (SELECT sum(if(grain = 'hourly' AND run = p.run, samples, 0))::BIGINT FROM summaries_by_run)
        AS hourly_samples,
    (SELECT sum(if(grain = 'daily' AND run = p.run, samples, 0))::BIGINT FROM summaries_by_run)
        AS daily_samples
FROM polls AS p
JOIN readings_by_run USING (run)
GROUP BY p.run, p.as_of, rows_extracted, stations_upserted
