SELECT
    record_id,
    batch_id,
    CASE
        WHEN clean_site_id IS NULL THEN 'site_id'
        WHEN (length(clean_site_name) <= 255) IS NOT TRUE THEN 'site_name'
        WHEN (abs(clean_latitude) <= 90) IS NOT TRUE THEN 'latitude'
        WHEN (abs(clean_longitude) <= 180) IS NOT TRUE THEN 'longitude'
        WHEN parameter_code IS NULL THEN 'parameter'
        WHEN clean_observed_at IS NULL THEN 'observed_at'
        WHEN abs(clean_value) >= 9999999.9995 THEN 'value'
        WHEN length(clean_unit) > 20 THEN 'unit'
    END AS reason,
    MAP {
        'site_id': site_id, 'site_name': site_name, 'latitude': lat, 'longitude': lon,
        'parameter': stated, 'observed_at': observed_at, 'value': value, 'unit': readable_unit
    }[reason] AS raw_text
FROM cleaned_records
LEFT JOIN dim_parameter ON clean_parameter = parameter_code
WHERE reason IS NOT NULL
