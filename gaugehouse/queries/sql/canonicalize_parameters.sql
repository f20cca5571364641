SELECT
    coalesce(r.requested, '') AS requested,
    coalesce(r.parameter, '') AS raw_parameter,
    coalesce(own.code, r.parameter, '') AS own_code,
    coalesce(clean_parameter, '') AS parameter,
    coalesce(clean_parameter, '') <> coalesce(own.code, r.parameter, '') AS overridden,
    r.standard_unit IS NOT NULL AS known,
    count(*) AS record_count
FROM cleaned_records AS r
LEFT JOIN measures AS own ON r.parameter = own.other_name
GROUP BY ALL
