-- Days per city and band of the daily mean.
WITH d AS (
  SELECT city,
         CASE WHEN count(value) > 0 THEN CAST(sum(value) AS DOUBLE) / count(value) END AS avg_pm25
  FROM raw_air_quality
  GROUP BY city, CAST(recorded_at AS DATE)
)
SELECT city,
       CASE WHEN avg_pm25 <= 30 THEN 'Good'
            WHEN avg_pm25 <= 60 THEN 'Satisfactory'
            WHEN avg_pm25 <= 90 THEN 'Moderate'
            WHEN avg_pm25 <= 120 THEN 'Poor'
            WHEN avg_pm25 <= 250 THEN 'Very Poor'
            ELSE 'Severe' END AS aqi_category,
       count(*) AS days
FROM d
GROUP BY ALL
