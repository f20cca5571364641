SELECT *, parameter AS stated FROM feed_records
