-- Every text record with its cleaned columns, whose names begin with clean_.
WITH stripped AS (
    SELECT
        r.*,
        coalesce(m.code, stated) AS clean_parameter,
        standard_unit,
        list_transform(
            [
                site_id, site_name, lat, lon, value,
                replace(coalesce(readable_unit, ''), chr(65533), '°')
            ],
            lambda t: regexp_replace(t, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
        ) AS texts
    FROM text_records AS r
    LEFT JOIN measures AS m ON stated IN (m.code, m.other_name)
), numbered AS (
    SELECT *, list_transform(
        [texts[3], texts[4], texts[5], regexp_extract(value, '\(([+-]?\d+(\.\d+)?)', 1)],
        lambda t: CASE
            WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE)
        END
    ) AS numbers
    FROM stripped
)
SELECT
    *,
    if(regexp_full_match(texts[1], '[+-]?\d+'), try_cast(texts[1] AS BIGINT), NULL)
        AS clean_site_id,
    texts[2] AS clean_site_name,
    numbers[1] AS clean_latitude,
    numbers[2] AS clean_longitude,
    numbers[3] AS plain,
    numbers[4] AS bracketed,
    if(clean_parameter = 'wind-direction', coalesce(bracketed, plain), plain) AS parsed,
    CASE
        WHEN clean_parameter IN ('temperature', 'heat-index', 'humidity') AND parsed = 0 THEN NULL
        WHEN clean_parameter = 'pressure' AND parsed <= 0 THEN NULL
        ELSE parsed
    END AS clean_value,
    CASE WHEN regexp_full_match(observed_at, '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
        THEN try_strptime(observed_at, '%Y-%m-%d %H:%M:%S')
    END AS wall_clock,
    wall_clock AT TIME ZONE 'Asia/Manila' AS clean_observed_at,
    CASE
        WHEN lower(texts[6]) IN ('', 'mslp') THEN coalesce(standard_unit, texts[6])
        WHEN contains(texts[6], 'C') AND NOT contains(texts[6], '°') THEN '°C'
        ELSE texts[6]
    END AS clean_unit
FROM numbered
