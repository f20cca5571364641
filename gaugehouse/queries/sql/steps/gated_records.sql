SELECT
    r.batch_id,
    (feed_order, pos) AS arrival,
    clean_site_id AS site_id,
    clean_site_name AS site_name,
    clean_latitude AS latitude,
    clean_longitude AS longitude,
    clean_parameter AS parameter,
    clean_observed_at AS observed_at,
    clean_value AS value,
    clean_unit AS unit,
    bool_and(clean_site_id NOTNULL AND clean_observed_at NOTNULL)
        OVER (PARTITION BY r.batch_id) AS readable
FROM cleaned_records AS r
JOIN counted_responses USING (response_id)
WHERE r.batch_id IN (SELECT batch_id FROM gate_batches WHERE loadable)
