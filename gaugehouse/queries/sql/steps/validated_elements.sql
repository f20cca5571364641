WITH checked AS (
    SELECT *, list_transform(['lat', 'lon'], lambda axis: coalesce(regexp_full_match(
        element ->> axis, '[\pZ\t-\r\x85]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\pZ\t-\r\x85]*'
    ), false)) AS is_number
    FROM elements
)
SELECT
    * EXCLUDE (is_number),
    CASE
        WHEN json_type(element) <> 'OBJECT' THEN 'not_object'
        WHEN (
            json_type(element, 'site_id') = 'VARCHAR'
            OR try_cast(element ->> 'site_id' AS DOUBLE) % 1 = 0
        ) IS NOT TRUE THEN 'site_id'
        WHEN (json_type(element, 'site_name') = 'VARCHAR') IS NOT TRUE THEN 'site_name'
        WHEN NOT is_number[1] THEN 'lat'
        WHEN NOT is_number[2] THEN 'lon'
        WHEN (json_type(element, 'parameter') = 'VARCHAR') IS NOT TRUE THEN 'parameter'
        WHEN json_type(element, 'readable_parameter') NOT IN ('VARCHAR', 'NULL')
            THEN 'readable_parameter'
        WHEN json_type(element, 'readable_unit') <> 'VARCHAR' THEN 'readable_unit'
        WHEN (json_type(element, 'observed_at') = 'VARCHAR') IS NOT TRUE THEN 'observed_at'
        WHEN json_type(element, 'value') IS NULL THEN 'value'
    END AS reject_reason
FROM checked
