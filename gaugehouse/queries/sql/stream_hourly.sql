-- readings := timely_for_hours
SELECT * FROM rollup_hourly
