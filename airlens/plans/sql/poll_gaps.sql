-- Gaps of more than 2 hours between a city's consecutive distinct poll times.
WITH p AS (
  SELECT DISTINCT city, inserted_at FROM raw_air_quality WHERE city IS NOT NULL
), g AS (
  SELECT city, inserted_at AS gap_start,
         lead(inserted_at) OVER (PARTITION BY city ORDER BY inserted_at) AS gap_end
  FROM p
)
SELECT city, gap_start, gap_end,
       CAST(date_diff('microsecond', gap_start, gap_end) AS DOUBLE) / 3600000000.0 AS gap_hours
FROM g
WHERE gap_end IS NOT NULL
  AND CAST(date_diff('microsecond', gap_start, gap_end) AS DOUBLE) / 3600000000.0 > 2
