SELECT
    record_id,
    clean_site_id AS site_id,
    clean_site_name AS site_name,
    clean_latitude AS latitude,
    clean_longitude AS longitude,
    clean_parameter AS parameter,
    clean_observed_at AS observed_at,
    clean_value AS value,
    clean_unit AS unit
FROM cleaned_records
