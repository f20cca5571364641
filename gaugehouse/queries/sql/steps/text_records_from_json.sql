-- The valid JSON records, spelled as flat text.
SELECT
    response_id, pos, batch_id, requested, fetched_at,
    coalesce(nullif(requested, ''), element ->> 'parameter') AS stated,
    CASE json_type(element, 'site_id')
        WHEN 'DOUBLE' THEN try_cast(element ->> 'site_id' AS BIGINT)::VARCHAR
        ELSE element ->> 'site_id'
    END AS site_id,
    element ->> 'site_name' AS site_name,
    element ->> 'lat' AS lat,
    element ->> 'lon' AS lon,
    element ->> 'parameter' AS parameter,
    element ->> 'readable_unit' AS readable_unit,
    element ->> 'observed_at' AS observed_at,
    CASE
        WHEN json_type(element, 'value') = 'BOOLEAN'
            THEN if((element ->> 'value') = 'true', '1', '0')
        WHEN json_type(element, 'value') NOT IN ('ARRAY', 'OBJECT') THEN element ->> 'value'
    END AS value
FROM validated_elements
WHERE reject_reason IS NULL
