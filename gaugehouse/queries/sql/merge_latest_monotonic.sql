WITH refused AS (
    SELECT s.*, 'refused' AS change
    FROM fact_latest AS s
    JOIN latest_per_series AS c USING (site_id, parameter)
    WHERE c.observed_at < s.observed_at
)
SELECT * FROM merge_latest ANTI JOIN refused USING (site_id, parameter)
UNION ALL BY NAME
SELECT * FROM refused
