-- Band of each city-day's unrounded mean, flagged days kept.
WITH d AS (
  SELECT city,
         CAST(recorded_at AS DATE) AS reading_date,
         CASE WHEN count(value) > 0 THEN CAST(sum(value) AS DOUBLE) / count(value) END AS avg_pm25,
         coalesce(max(value) > 500, false) AS likely_sensor_error
  FROM raw_air_quality
  GROUP BY city, CAST(recorded_at AS DATE)
)
SELECT city, reading_date, avg_pm25,
       CASE WHEN avg_pm25 <= 30 THEN 'Good'
            WHEN avg_pm25 <= 60 THEN 'Satisfactory'
            WHEN avg_pm25 <= 90 THEN 'Moderate'
            WHEN avg_pm25 <= 120 THEN 'Poor'
            WHEN avg_pm25 <= 250 THEN 'Very Poor'
            ELSE 'Severe' END AS aqi_category,
       likely_sensor_error
FROM d
