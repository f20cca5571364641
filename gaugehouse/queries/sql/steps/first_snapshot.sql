SELECT * FROM offers QUALIFY observed_at = max(observed_at) OVER (PARTITION BY site_id, parameter)
