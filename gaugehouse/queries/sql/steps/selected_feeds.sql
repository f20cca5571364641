SELECT * FROM (VALUES (0, 'wind-speed'), (1, 'rainfall')) AS f (feed_order, requested)
