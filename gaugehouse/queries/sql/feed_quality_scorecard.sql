SELECT
    requested,
    time_bucket(INTERVAL 1 HOUR, fetched_at) AS hour_start,
    count(*) AS responses,
    count(DISTINCT batch_id) AS batches,
    count(error) AS rejected_responses,
    coalesce(sum(len(items)), 0)::BIGINT AS records,
    coalesce(sum(invalid), 0)::BIGINT AS invalid_records,
    coalesce(sum(octet_length(body)), 0)::BIGINT AS body_bytes
FROM envelopes
LEFT JOIN (
    SELECT response_id, count(reject_reason) AS invalid FROM validate_records GROUP BY ALL
) USING (response_id)
GROUP BY ALL
