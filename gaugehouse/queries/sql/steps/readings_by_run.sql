-- The fact table during each run, after its inserts and before its expiry, built run by run.
WITH RECURSIVE held AS (
    SELECT *, ingested_at AS as_of FROM poll_offers WHERE run = 1
    UNION ALL
    SELECT
        run, site_id, observed_at, parameter,
        arg_min_null(value, ingested_at), min(ingested_at), any_value(polls.as_of)
    FROM (
        SELECT run + 1 AS run, site_id, observed_at, parameter, value, ingested_at
        FROM held
        WHERE observed_at >= as_of - INTERVAL 48 HOUR
        UNION ALL
        SELECT * FROM poll_offers WHERE run - 1 IN (SELECT run FROM held)
    )
    JOIN polls USING (run)
    GROUP BY run, site_id, observed_at, parameter
)
SELECT *, observed_at < as_of - INTERVAL 48 HOUR AS expired FROM held
