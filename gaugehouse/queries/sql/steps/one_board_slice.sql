SELECT * REPLACE ('' AS region) FROM latest_view
