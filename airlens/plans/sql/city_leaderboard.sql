-- Clean cities since 2026-06-01 by mean clean daily PM2.5, halves to even at
-- 1 place on exact 1e-10 units, then banded and given exercise advice.
WITH d AS (
  SELECT city,
         CASE WHEN count(value) > 0 THEN CAST(sum(value) AS DOUBLE) / count(value) END AS avg_pm25
  FROM raw_air_quality
  WHERE CAST(recorded_at AS DATE) >= DATE '2026-06-01' AND city IS NOT NULL
  GROUP BY city, CAST(recorded_at AS DATE)
  HAVING NOT coalesce(max(value) > 500, false)
), c AS (
  SELECT city,
         sum(CAST(CAST(avg_pm25 AS DECIMAL(28,10)) * 10000000000 AS HUGEINT)) AS s,
         CAST(count(avg_pm25) AS HUGEINT) * 1000000000 AS dv
  FROM d GROUP BY city
), r AS (
  SELECT city,
         CASE WHEN dv > 0 THEN
           CAST(sign(s) * (abs(s) // dv + CASE WHEN 2 * (abs(s) % dv) > dv THEN 1
                                              WHEN 2 * (abs(s) % dv) = dv THEN (abs(s) // dv) % 2
                                              ELSE 0 END) AS DOUBLE) / 10
         END AS avg_pm25
  FROM c
)
SELECT city, avg_pm25,
       CASE WHEN avg_pm25 <= 30 THEN 'Good'
            WHEN avg_pm25 <= 60 THEN 'Satisfactory'
            WHEN avg_pm25 <= 90 THEN 'Moderate'
            WHEN avg_pm25 <= 120 THEN 'Poor'
            WHEN avg_pm25 <= 250 THEN 'Very Poor'
            ELSE 'Severe' END AS aqi_category,
       CASE WHEN avg_pm25 <= 60 THEN 'Yes' WHEN avg_pm25 <= 90 THEN 'With caution' ELSE 'No' END AS safe_to_exercise
FROM r
