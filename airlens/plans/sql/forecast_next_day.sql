-- Least-squares trend of clean daily means against days since the city's first
-- clean day since 2026-06-01, one day past its last; NULL figures under 4 days.
WITH d AS (
  SELECT city,
         CAST(recorded_at AS DATE) AS reading_date,
         CAST(sum(value) AS DOUBLE) / count(value) AS y
  FROM raw_air_quality
  WHERE CAST(recorded_at AS DATE) >= DATE '2026-06-01' AND city IS NOT NULL
  GROUP BY city, CAST(recorded_at AS DATE)
  HAVING NOT coalesce(max(value) > 500, false) AND count(value) > 0
), x AS (
  SELECT city, reading_date, y,
         CAST(date_diff('day', min(reading_date) OVER (PARTITION BY city), reading_date) AS DOUBLE) AS x
  FROM d
), f AS (
  SELECT city, count(*) AS n, max(reading_date) AS last_date, max(x) AS max_x,
         regr_slope(y, x) AS b, regr_intercept(y, x) AS a, stddev_pop(y) AS sd
  FROM x GROUP BY city
), g AS (
  SELECT city, last_date + INTERVAL 1 DAY AS fd, n,
         CASE WHEN n >= 4 THEN greatest(0.0, round_even(a + b * (max_x + 1), 1)) END AS forecast,
         CASE WHEN n >= 4 THEN round_even(0.5 * sd, 1) END AS margin
  FROM f
)
SELECT city, CAST(fd AS DATE) AS forecast_date, forecast, margin,
       CASE WHEN n < 4 THEN NULL
            WHEN forecast <= 30 THEN 'Good'
            WHEN forecast <= 60 THEN 'Satisfactory'
            WHEN forecast <= 90 THEN 'Moderate'
            WHEN forecast <= 120 THEN 'Poor'
            WHEN forecast <= 250 THEN 'Very Poor'
            ELSE 'Severe' END AS aqi_category
FROM g
