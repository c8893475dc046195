-- Latest clean status per city since 2026-06-01; each figure from the latest
-- day on which it is not NULL; band and advice from the unrounded mean.
WITH d AS (
  SELECT city,
         CAST(recorded_at AS DATE) AS reading_date,
         CASE WHEN count(value) > 0 THEN CAST(sum(value) AS DOUBLE) / count(value) END AS avg_pm25,
         CAST(max(value) AS DOUBLE) AS max_pm25,
         count(*) AS num_readings
  FROM raw_air_quality
  WHERE CAST(recorded_at AS DATE) >= DATE '2026-06-01' AND city IS NOT NULL
  GROUP BY city, CAST(recorded_at AS DATE)
  HAVING NOT coalesce(max(value) > 500, false)
), s AS (
  SELECT city,
         max(reading_date) AS reading_date,
         arg_max(avg_pm25, reading_date) FILTER (WHERE avg_pm25 IS NOT NULL) AS avg_pm25,
         arg_max(max_pm25, reading_date) FILTER (WHERE max_pm25 IS NOT NULL) AS max_pm25,
         arg_max(num_readings, reading_date) AS num_readings
  FROM d GROUP BY city
), b AS (
  SELECT *,
         CASE WHEN avg_pm25 <= 30 THEN 'Good'
              WHEN avg_pm25 <= 60 THEN 'Satisfactory'
              WHEN avg_pm25 <= 90 THEN 'Moderate'
              WHEN avg_pm25 <= 120 THEN 'Poor'
              WHEN avg_pm25 <= 250 THEN 'Very Poor'
              ELSE 'Severe' END AS aqi_category
  FROM s
)
SELECT city, reading_date, avg_pm25, max_pm25, num_readings, aqi_category,
       CASE aqi_category
         WHEN 'Good' THEN 'Safe for all outdoor activities.'
         WHEN 'Satisfactory' THEN 'Sensitive groups should limit exertion.'
         WHEN 'Moderate' THEN 'Children and elderly avoid outdoor exertion.'
         WHEN 'Poor' THEN 'Wear a mask if going outside.'
         WHEN 'Very Poor' THEN 'Avoid going outside.'
         ELSE 'Health emergency. Stay indoors.' END AS advice
FROM b
