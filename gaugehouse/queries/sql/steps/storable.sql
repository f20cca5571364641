-- Going through text rounds a value's shortest decimal form rather than its binary one.
SELECT DISTINCT * REPLACE (try_cast(value::VARCHAR AS DECIMAL(10, 3)) AS value)
FROM staged_readings
ANTI JOIN check_constraints USING (arrival_id)
