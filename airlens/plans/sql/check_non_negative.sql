-- Staged rows with a negative reading.
SELECT city, location_id, value AS pm25_value, recorded_at, inserted_at
FROM raw_air_quality
WHERE value < 0
