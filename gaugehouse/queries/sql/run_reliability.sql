WITH waits AS (
    SELECT
        *,
        status = 'success' AS ok,
        try_cast(regexp_extract(notes, 'deleted_raw=(\d*)', 1) AS BIGINT) AS deleted,
        epoch_us(started_at)
            - lag(epoch_us(started_at)) OVER (PARTITION BY status ORDER BY started_at, run_id)
            AS wait
    FROM etl_run
)
SELECT
    timezone('UTC', started_at)::DATE AS day,
    count(*) AS runs,
    count(*) FILTER (ok) AS successes,
    count(*) - count(finished_at) AS unfinished,
    coalesce(sum(rows_extracted) FILTER (ok), 0)::BIGINT AS rows_extracted,
    coalesce(sum(rows_inserted) FILTER (ok), 0)::BIGINT AS rows_inserted,
    coalesce(sum(deleted) FILTER (ok), 0)::BIGINT AS deleted_raw,
    max(wait // 1000000) FILTER (ok) AS longest_wait_seconds
FROM waits
GROUP BY ALL
