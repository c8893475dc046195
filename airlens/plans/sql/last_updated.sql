-- Latest clean date since 2026-06-01 as 'dd Mon yyyy', or a dash when none.
WITH d AS (
  SELECT CAST(recorded_at AS DATE) AS reading_date
  FROM raw_air_quality
  WHERE CAST(recorded_at AS DATE) >= DATE '2026-06-01'
  GROUP BY city, CAST(recorded_at AS DATE)
  HAVING NOT coalesce(max(value) > 500, false)
)
SELECT coalesce(strftime(max(reading_date), '%d %b %Y'), '—') AS last_updated FROM d
