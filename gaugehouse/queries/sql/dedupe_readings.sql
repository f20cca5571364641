SELECT
    batch_id, site_id, observed_at, parameter, arrival_id, value, unit, ingested_at,
    count(*) OVER reading AS arrivals
FROM storable
WINDOW reading AS (PARTITION BY batch_id, site_id, observed_at, parameter)
QUALIFY arrival_id = max(arrival_id) OVER reading
