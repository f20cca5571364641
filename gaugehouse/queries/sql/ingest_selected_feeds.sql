-- text_records := text_records_from_json
-- expected_feeds := selected_feeds
SELECT * FROM ingest_responses
