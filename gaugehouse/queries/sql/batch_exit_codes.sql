-- text_records := text_records_from_json
WITH staged AS (
    SELECT
        batch_id,
        CASE
            WHEN NOT loadable THEN 'extract'
            WHEN batch_id IN (SELECT batch_id FROM gated_records WHERE NOT readable)
                THEN 'transform'
            WHEN batch_id IN (
                SELECT batch_id
                FROM ingest_responses
                WHERE abs(latitude) > 90 OR abs(longitude) > 180 OR abs(value) >= 9999999.9995
                    OR length(site_name) > 255 OR length(unit) > 20
                    OR parameter NOT IN (SELECT parameter_code FROM dim_parameter)
            ) THEN 'load'
        END AS failed_stage
    FROM gate_batches
)
SELECT
    batch_id,
    CASE WHEN failed_stage IS NULL THEN 0 WHEN failed_stage = 'load' THEN 2 ELSE 1 END AS exit_code,
    failed_stage
FROM staged
