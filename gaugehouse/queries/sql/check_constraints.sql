SELECT DISTINCT arrival_id, found[1] AS column_name, found[2] AS rule
FROM (
    SELECT arrival_id, unnest([
        ('site_id', 'not_null', site_id IS NULL),
        ('site_name', 'not_null', site_name IS NULL),
        ('latitude', 'not_null', latitude IS NULL),
        ('longitude', 'not_null', longitude IS NULL),
        ('parameter', 'not_null', parameter IS NULL),
        ('observed_at', 'not_null', observed_at IS NULL),
        ('unit', 'not_null', unit IS NULL),
        ('latitude', 'range', latitude NOT BETWEEN -90 AND 90),
        ('longitude', 'range', longitude NOT BETWEEN -180 AND 180),
        ('value', 'range', NOT abs(value) < 9999999.9995),
        ('site_name', 'length', length(site_name) > 255),
        ('parameter', 'length', length(parameter) > 50),
        ('unit', 'length', length(unit) > 20),
        ('parameter', 'unknown_code', parameter IS NOT NULL AND parameter_code IS NULL)
    ]) AS found
    FROM staged_readings
    LEFT JOIN dim_parameter ON parameter = parameter_code
)
WHERE found[3]
