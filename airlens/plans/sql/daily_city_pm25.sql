-- Daily PM2.5 per city: exact decimal sum over the count of values, max, rows.
SELECT city,
       CAST(recorded_at AS DATE) AS reading_date,
       CASE WHEN count(value) > 0 THEN CAST(sum(value) AS DOUBLE) / count(value) END AS avg_pm25,
       CAST(max(value) AS DOUBLE) AS max_pm25,
       count(*) AS num_readings
FROM raw_air_quality
GROUP BY city, CAST(recorded_at AS DATE)
