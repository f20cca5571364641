-- readings := loaded_readings
SELECT
    table_name,
    count(*) AS row_count,
    count(DISTINCT site_id) AS station_count,
    sum(value)::DECIMAL(20, 3) AS value_sum,
    sum(sample_count)::BIGINT AS sample_sum
FROM merged_rows
WHERE NOT expired
GROUP BY ALL
