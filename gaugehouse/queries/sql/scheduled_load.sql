-- text_records := text_records_from_json
-- clock := responses_clock
-- offers := response_offers
-- seen_stations := response_stations
-- readings := loaded_readings
SELECT
    site_id, parameter, site_name, observed_at, l.value,
    count(*) FILTER (table_name = 'fact_telemetry') AS raw_rows,
    count(*) FILTER (table_name = 'agg_hourly') AS hourly_rows,
    sum(if(table_name = 'agg_hourly', sample_count, 0))::BIGINT AS hourly_samples,
    count(*) FILTER (table_name = 'agg_daily') AS daily_rows,
    sum(if(table_name = 'agg_daily', sample_count, 0))::BIGINT AS daily_samples
FROM merge_latest AS l
JOIN merged_rows USING (site_id, parameter)
LEFT JOIN upsert_stations USING (site_id)
WHERE NOT expired
GROUP BY ALL
