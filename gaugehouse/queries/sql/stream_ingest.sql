-- text_records := text_records_from_json
SELECT
    response_id,
    pos,
    clean_site_id AS site_id,
    clean_site_name AS site_name,
    clean_latitude AS latitude,
    clean_longitude AS longitude,
    clean_parameter AS parameter,
    clean_observed_at AS observed_at,
    clean_value AS value,
    clean_unit AS unit,
    fetched_at AS ingested_at
FROM cleaned_records
WHERE clean_site_id IS NOT NULL AND clean_observed_at IS NOT NULL
