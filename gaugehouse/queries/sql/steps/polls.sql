SELECT
    run, ingested_at AS as_of,
    count(*) AS rows_extracted, count(DISTINCT site_id) AS stations_upserted
FROM poll_offers
GROUP BY ALL
