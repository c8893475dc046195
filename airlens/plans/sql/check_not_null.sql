-- One row per staged row and tested column that is NULL in it.
SELECT 'city' AS check_column, city, location_id, value AS pm25_value, recorded_at, inserted_at
FROM raw_air_quality WHERE city IS NULL
UNION ALL
SELECT 'pm25_value', city, location_id, value, recorded_at, inserted_at
FROM raw_air_quality WHERE value IS NULL
UNION ALL
SELECT 'recorded_at', city, location_id, value, recorded_at, inserted_at
FROM raw_air_quality WHERE recorded_at IS NULL
