-- Raw rows inserted more than 24 hours after they were recorded.
SELECT id, city, location_id, recorded_at, inserted_at,
       CAST(date_diff('microsecond', recorded_at, inserted_at) AS DOUBLE) / 3600000000.0 AS lag_hours
FROM raw_air_quality
WHERE recorded_at IS NOT NULL
  AND CAST(date_diff('microsecond', recorded_at, inserted_at) AS DOUBLE) / 3600000000.0 > 24
