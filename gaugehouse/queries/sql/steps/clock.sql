SELECT TIMESTAMPTZ '2025-07-18 06:20:00+00' AS as_of
