-- Distinct cities with a day whose maximum is above 500.
SELECT DISTINCT city
FROM raw_air_quality
GROUP BY city, CAST(recorded_at AS DATE)
HAVING max(value) > 500
