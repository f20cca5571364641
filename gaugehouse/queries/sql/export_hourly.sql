SELECT * REPLACE (
    avg_value::DOUBLE AS avg_value,
    min_value::DOUBLE AS min_value,
    max_value::DOUBLE AS max_value,
    sample_count::BIGINT AS sample_count
)
FROM hourly_view
