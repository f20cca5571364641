SELECT
    coalesce(clean_parameter, '') AS parameter,
    coalesce(readable_unit, '') AS raw_unit,
    clean_unit AS unit,
    count(*) AS record_count
FROM cleaned_records
GROUP BY ALL
