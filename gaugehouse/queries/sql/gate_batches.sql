WITH per_batch AS (
    SELECT
        c.batch_id,
        list(DISTINCT c.requested) FILTER (reject_reason IS NULL) AS passed,
        count(*) FILTER (reject_reason IS NULL) AS valid_records,
        count(reject_reason) AS invalid_records
    FROM counted_responses AS c
    JOIN validated_elements USING (response_id)
    GROUP BY ALL
), every_batch AS (
    SELECT DISTINCT
        batch_id, (SELECT list(requested ORDER BY feed_order) FROM expected_feeds) AS due
    FROM feed_responses
)
SELECT
    batch_id,
    coalesce(len(passed), 0) = len(due) AS loadable,
    coalesce(list_aggregate(
        list_filter(due, lambda feed: list_contains(passed, feed) IS NOT TRUE), 'string_agg', ','
    ), '') AS failed_feeds,
    coalesce(valid_records, 0) AS valid_records,
    coalesce(invalid_records, 0) AS invalid_records
FROM every_batch
LEFT JOIN per_batch USING (batch_id)
