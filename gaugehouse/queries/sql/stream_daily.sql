-- readings := timely_for_days
SELECT * FROM rollup_daily
