SELECT site_id, site_name, latitude, longitude
FROM storable
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY batch_id DESC, arrival_id DESC) = 1
