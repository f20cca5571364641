SELECT
    site_id,
    ingested_at AS last_heard_at,
    ingested_at + INTERVAL 90 MINUTE AS alert_at,
    lead(ingested_at) OVER (PARTITION BY site_id ORDER BY ingested_at) AS resumed_at
FROM (SELECT DISTINCT site_id, ingested_at FROM fact_telemetry)
QUALIFY coalesce(resumed_at, max(ingested_at) OVER ()) > alert_at
