-- Counts of city-days since 2026-06-01: total, clean, flagged, distinct clean dates.
WITH d AS (
  SELECT CAST(recorded_at AS DATE) AS reading_date, coalesce(max(value) > 500, false) AS flagged
  FROM raw_air_quality
  WHERE CAST(recorded_at AS DATE) >= DATE '2026-06-01'
  GROUP BY city, CAST(recorded_at AS DATE)
)
SELECT count(*) AS total,
       count(*) FILTER (WHERE NOT flagged) AS clean,
       count(*) FILTER (WHERE flagged) AS flagged,
       count(DISTINCT reading_date) FILTER (WHERE NOT flagged) AS days_tracked
FROM d
