-- text_records := text_records_by_own_parameter
WITH complete AS (
    SELECT * FROM normalize_records WHERE COLUMNS(* EXCLUDE (value)) IS NOT NULL
)
SELECT
    site_id, observed_at, parameter, value, unit,
    TIMESTAMPTZ '2025-07-18 22:00:00+00' AS ingested_at,
    first(site_name) OVER station AS site_name,
    first(latitude) OVER station AS latitude,
    first(longitude) OVER station AS longitude
FROM complete
WINDOW station AS (PARTITION BY site_id ORDER BY record_id DESC)
QUALIFY row_number() OVER (PARTITION BY site_id, observed_at, parameter ORDER BY record_id DESC) = 1
