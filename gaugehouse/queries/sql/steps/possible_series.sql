SELECT *, unnest((SELECT codes FROM catalog_codes)) AS parameter FROM dim_station
