-- text_records := text_records_from_json
-- clock := responses_clock
-- offers := response_offers
SELECT
    site_id, parameter, site_name, latitude, longitude, 'Unknown' AS region, observed_at, value,
    coalesce(unit, default_unit) AS unit,
    if(
        value IS NULL,
        'Offline / Fault',
        if(observed_at + INTERVAL 90 MINUTE < (SELECT as_of FROM clock), 'Stale', 'Active')
    ) AS station_status
FROM (SELECT *, unnest((SELECT codes FROM catalog_codes)) AS parameter FROM response_stations)
JOIN dim_parameter ON parameter = parameter_code
LEFT JOIN first_snapshot USING (site_id, parameter)
