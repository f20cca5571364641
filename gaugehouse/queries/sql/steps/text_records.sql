SELECT *, coalesce(nullif(requested, ''), parameter) AS stated FROM feed_records
