SELECT
    table_name, day,
    count(*) AS row_count,
    count(DISTINCT site_id) AS station_count,
    count(*) - count(value) AS null_values,
    sum(value)::DECIMAL(20, 3) AS value_sum
FROM child_rows
GROUP BY ALL
