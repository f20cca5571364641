SELECT
    dense_rank() OVER (ORDER BY ingested_at) AS run,
    site_id, observed_at, parameter, value, ingested_at
FROM storable
QUALIFY 1 = row_number() OVER (
    PARTITION BY ingested_at, site_id, observed_at, parameter ORDER BY batch_id, arrival_id DESC
)
