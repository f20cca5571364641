SELECT TIMESTAMPTZ '2025-07-18 11:55:00+00' AS as_of
