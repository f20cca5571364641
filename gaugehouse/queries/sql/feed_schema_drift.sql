SELECT
    requested, field, kind AS json_type, count(*) AS record_count,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    field IN (
        'site_id', 'site_name', 'lat', 'lon', 'parameter', 'readable_parameter', 'readable_unit',
        'observed_at', 'value', '24_hr_value', 'hr_value_24'
    ) AS in_schema
FROM (SELECT *, unnest(json_keys(element)) AS field FROM elements)
JOIN json_types ON sql_type = json_type(element, '$."' || field || '"')
GROUP BY ALL
