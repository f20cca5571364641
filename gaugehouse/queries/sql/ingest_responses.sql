-- text_records := text_records_from_json
SELECT
    batch_id, site_id, observed_at, parameter, value, unit,
    first(site_name) OVER station AS site_name,
    first(latitude) OVER station AS latitude,
    first(longitude) OVER station AS longitude
FROM gated_records
WHERE readable
WINDOW station AS (PARTITION BY batch_id, site_id ORDER BY arrival DESC)
QUALIFY arrival = max(arrival) OVER (PARTITION BY batch_id, site_id, observed_at, parameter)
