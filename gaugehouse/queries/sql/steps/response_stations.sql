SELECT DISTINCT site_id, site_name, latitude, longitude
FROM passed_readings
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY site_id)
