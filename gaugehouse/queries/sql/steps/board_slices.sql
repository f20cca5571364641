SELECT * FROM latest_view
