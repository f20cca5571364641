SELECT * FROM offers ANTI JOIN fact_telemetry USING (site_id, observed_at, parameter)
