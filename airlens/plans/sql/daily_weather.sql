-- Daily mean weather per city, each mean rounded to 2 places with halves away
-- from zero, computed exactly on integer micro-units.
WITH s AS (
  SELECT city,
         CAST(recorded_at AS DATE) AS reading_date,
         sum(CAST(temperature * 1000000 AS HUGEINT)) AS t, count(temperature) AS nt,
         sum(CAST(humidity * 1000000 AS HUGEINT)) AS h, count(humidity) AS nh,
         sum(CAST(wind_speed * 1000000 AS HUGEINT)) AS w, count(wind_speed) AS nw
  FROM raw_weather
  GROUP BY city, CAST(recorded_at AS DATE)
)
SELECT city, reading_date,
       CASE WHEN nt > 0 THEN CAST(sign(t) * ((2 * abs(t) + nt * 10000) // (2 * nt * 10000)) AS DOUBLE) / 100 END AS avg_temp,
       CASE WHEN nh > 0 THEN CAST(sign(h) * ((2 * abs(h) + nh * 10000) // (2 * nh * 10000)) AS DOUBLE) / 100 END AS avg_humidity,
       CASE WHEN nw > 0 THEN CAST(sign(w) * ((2 * abs(w) + nw * 10000) // (2 * nw * 10000)) AS DOUBLE) / 100 END AS avg_wind_speed
FROM s
