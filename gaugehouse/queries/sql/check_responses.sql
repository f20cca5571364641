SELECT response_id, batch_id, requested, error, len(items)::INT AS record_count FROM envelopes
