-- Joined city-days per city and weather-pollution pattern.
WITH joined AS (
  WITH d AS (
    SELECT city,
           CAST(recorded_at AS DATE) AS reading_date,
           CASE WHEN count(value) > 0 THEN CAST(sum(value) AS DOUBLE) / count(value) END AS avg_pm25,
           coalesce(max(value) > 500, false) AS likely_sensor_error
    FROM raw_air_quality
    GROUP BY city, CAST(recorded_at AS DATE)
  ), s AS (
    SELECT city,
           CAST(recorded_at AS DATE) AS reading_date,
           sum(CAST(temperature * 1000000 AS HUGEINT)) AS t, count(temperature) AS nt,
           sum(CAST(humidity * 1000000 AS HUGEINT)) AS h, count(humidity) AS nh,
           sum(CAST(wind_speed * 1000000 AS HUGEINT)) AS w, count(wind_speed) AS nw
    FROM raw_weather
    GROUP BY city, CAST(recorded_at AS DATE)
  ), w AS (
    SELECT city, reading_date,
           CASE WHEN nt > 0 THEN CAST(sign(t) * ((2 * abs(t) + nt * 10000) // (2 * nt * 10000)) AS DOUBLE) / 100 END AS avg_temp,
           CASE WHEN nh > 0 THEN CAST(sign(h) * ((2 * abs(h) + nh * 10000) // (2 * nh * 10000)) AS DOUBLE) / 100 END AS avg_humidity,
           CASE WHEN nw > 0 THEN CAST(sign(w) * ((2 * abs(w) + nw * 10000) // (2 * nw * 10000)) AS DOUBLE) / 100 END AS avg_wind_speed
    FROM s
  )
  SELECT d.city, d.reading_date, d.avg_pm25, w.avg_temp, w.avg_humidity, w.avg_wind_speed,
         CASE WHEN w.avg_humidity > 70 AND d.avg_pm25 > 50 THEN 'High humidity + High pollution'
              WHEN w.avg_wind_speed > 5 AND d.avg_pm25 < 40 THEN 'High wind + Low pollution'
              ELSE 'Normal conditions' END AS weather_pollution_pattern
  FROM d JOIN w ON d.city = w.city AND d.reading_date = w.reading_date
  WHERE NOT d.likely_sensor_error
)
SELECT city, weather_pollution_pattern AS pattern, count(*) AS days
FROM joined
GROUP BY city, weather_pollution_pattern
