SELECT
    record_id, clean_parameter AS parameter, parsed, clean_value AS value,
    CASE
        WHEN upper(coalesce(texts[5], '')) IN ('', 'NA', 'N/A', 'NULL', '-') THEN 'missing'
        WHEN parsed IS NULL THEN 'unparseable'
        WHEN clean_value IS NULL THEN 'fault'
        ELSE 'ok'
    END AS outcome
FROM cleaned_records
