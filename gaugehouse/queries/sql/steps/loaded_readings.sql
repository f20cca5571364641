SELECT * EXCLUDE (reading_id) FROM fact_telemetry
UNION ALL BY NAME
SELECT * FROM append_new_readings
