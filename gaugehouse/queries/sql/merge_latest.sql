WITH taken AS (
    SELECT c.*, if(s.observed_at IS NULL, 'inserted', 'updated') AS change
    FROM latest_per_series AS c
    LEFT JOIN fact_latest AS s USING (site_id, parameter)
    WHERE (c.observed_at, c.value) IS DISTINCT FROM (s.observed_at, s.value)
)
SELECT * FROM taken
UNION ALL BY NAME
SELECT *, 'kept' AS change FROM fact_latest ANTI JOIN taken USING (site_id, parameter)
