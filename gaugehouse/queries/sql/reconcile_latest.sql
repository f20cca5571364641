SELECT
    site_id, parameter,
    CASE
        WHEN s.observed_at IS NULL THEN 'missing'
        WHEN s.observed_at < r.observed_at THEN 'behind'
        WHEN s.observed_at = r.observed_at AND s.value IS DISTINCT FROM r.value THEN 'different'
    END AS problem,
    r.observed_at AS raw_observed_at, r.value AS raw_value,
    s.observed_at AS stored_observed_at, s.value AS stored_value
FROM stream_latest AS r
LEFT JOIN fact_latest AS s USING (site_id, parameter)
WHERE problem IS NOT NULL
