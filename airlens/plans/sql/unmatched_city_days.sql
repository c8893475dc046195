-- City-days on exactly one side of the same-day air/weather join.
WITH a AS (
  SELECT DISTINCT city, CAST(recorded_at AS DATE) AS reading_date
  FROM raw_air_quality WHERE city IS NOT NULL AND recorded_at IS NOT NULL
), w AS (
  SELECT DISTINCT city, CAST(recorded_at AS DATE) AS reading_date
  FROM raw_weather WHERE city IS NOT NULL AND recorded_at IS NOT NULL
)
SELECT city, reading_date, 'air_only' AS side FROM a
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.city = a.city AND w.reading_date = a.reading_date)
UNION ALL
SELECT city, reading_date, 'weather_only' FROM w
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.city = w.city AND a.reading_date = w.reading_date)
