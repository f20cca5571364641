SELECT * REPLACE (value::DOUBLE AS value) FROM latest_view
