-- Distinct non-NULL cities with a clean day since 2026-06-01.
SELECT DISTINCT city
FROM raw_air_quality
WHERE CAST(recorded_at AS DATE) >= DATE '2026-06-01' AND city IS NOT NULL
GROUP BY city, CAST(recorded_at AS DATE)
HAVING NOT coalesce(max(value) > 500, false)
