-- Unflagged daily rows on or after 2026-06-01.
SELECT city,
       CAST(recorded_at AS DATE) AS reading_date,
       CASE WHEN count(value) > 0 THEN CAST(sum(value) AS DOUBLE) / count(value) END AS avg_pm25,
       CAST(max(value) AS DOUBLE) AS max_pm25,
       count(*) AS num_readings,
       false AS likely_sensor_error
FROM raw_air_quality
WHERE CAST(recorded_at AS DATE) >= DATE '2026-06-01'
GROUP BY city, CAST(recorded_at AS DATE)
HAVING NOT coalesce(max(value) > 500, false)
