-- Clean daily means since 2026-06-01 for every non-NULL city.
SELECT city,
       CAST(recorded_at AS DATE) AS reading_date,
       CASE WHEN count(value) > 0 THEN CAST(sum(value) AS DOUBLE) / count(value) END AS avg_pm25
FROM raw_air_quality
WHERE CAST(recorded_at AS DATE) >= DATE '2026-06-01' AND city IS NOT NULL
GROUP BY city, CAST(recorded_at AS DATE)
HAVING NOT coalesce(max(value) > 500, false)
