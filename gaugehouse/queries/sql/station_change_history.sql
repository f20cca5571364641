WITH states AS (
    SELECT *, (site_name, latitude, longitude) AS state
    FROM storable
    QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY site_id, batch_id)
), changes AS (
    SELECT
        *,
        state IS DISTINCT FROM (lag(state) OVER (PARTITION BY site_id ORDER BY batch_id)) AS changed
    FROM states
), numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY site_id ORDER BY batch_id))::INT AS version
    FROM changes
)
SELECT
    site_id, version, site_name, latitude, longitude,
    min_by(ingested_at, batch_id) AS valid_from,
    lead(valid_from) OVER (PARTITION BY site_id ORDER BY version) AS valid_to,
    count(*) AS batches
FROM numbered
GROUP BY site_id, version, site_name, latitude, longitude
