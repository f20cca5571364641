SELECT * FROM ingest_responses JOIN batch_exit_codes USING (batch_id) WHERE exit_code = 0
