SELECT batch_id, requested, feed_order, max(response_id) AS response_id
FROM feed_responses
JOIN expected_feeds USING (requested)
GROUP BY ALL
