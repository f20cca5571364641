-- text_records := text_records_from_json
SELECT
    batch_id,
    (row_number() OVER (batch ORDER BY site_id, observed_at, parameter))::INT AS preview_row,
    site_id, observed_at, parameter, value, unit,
    count(DISTINCT site_id) OVER batch AS stations,
    count(*) OVER batch AS readings,
    count(*) OVER batch - count(value) OVER batch AS null_values
FROM ingest_responses
WINDOW batch AS (PARTITION BY batch_id)
QUALIFY preview_row <= 5
