SELECT * EXCLUDE (reading_id) FROM fact_telemetry
