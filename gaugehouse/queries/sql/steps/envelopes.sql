-- DuckDB marks a bad byte with a question mark, so real ones are turned into JSON escapes first.
WITH decoded AS (
    SELECT
        *,
        replace(coalesce(body::VARCHAR, ''), '?', '\x5Cu003f')::BLOB AS guarded,
        replace(decode(guarded, 'replace'), '?', chr(65533)) AS content,
        if(json_valid(content), content, NULL)::JSON AS document
    FROM feed_responses
)
SELECT
    *,
    CASE
        WHEN regexp_full_match(content, '[\pZ\t-\r\x85]*') THEN 'blank'
        WHEN document IS NULL THEN 'not_json'
        WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
        WHEN coalesce((document -> 'success')::VARCHAR, 'null')
            IN ('null', 'false', '0', '0.0', '""', '[]', '{}') THEN 'unsuccessful'
        WHEN json_type(document, 'data') IS NULL THEN 'no_data'
        WHEN json_type(document, 'data') <> 'ARRAY' THEN 'data_not_list'
    END AS error,
    if(error IS NULL, json_extract(document, '$.data[*]'), NULL) AS items
FROM decoded
