SELECT
    record_id,
    parsed AS degrees,
    if(bracketed IS NOT NULL, 'bracket', if(plain IS NOT NULL, 'plain', 'none')) AS source
FROM cleaned_records
WHERE stated IN ('wind-direction', 'wind_direction')
