-- Days above 500 that are not flagged; the flag is defined by the same rule.
WITH d AS (
  SELECT city,
         CAST(recorded_at AS DATE) AS reading_date,
         CASE WHEN count(value) > 0 THEN CAST(sum(value) AS DOUBLE) / count(value) END AS avg_pm25,
         CAST(max(value) AS DOUBLE) AS max_pm25,
         count(*) AS num_readings,
         coalesce(max(value) > 500, false) AS likely_sensor_error
  FROM raw_air_quality
  GROUP BY city, CAST(recorded_at AS DATE)
)
SELECT * FROM d WHERE max_pm25 > 500 AND NOT likely_sensor_error
