-- Never-flagged cities (NOT IN semantics) ranked by mean daily PM2.5, dirtiest
-- first. Means of daily means are exact on 1e-10 units, shown to 2 places with
-- halves away from zero.
WITH d AS (
  SELECT city,
         CASE WHEN count(value) > 0 THEN CAST(sum(value) AS DOUBLE) / count(value) END AS avg_pm25,
         max(value) AS max_value,
         count(*) AS n
  FROM raw_air_quality
  GROUP BY city, CAST(recorded_at AS DATE)
), k AS (
  SELECT * FROM d
  WHERE city NOT IN (SELECT city FROM d WHERE max_value > 500)
), c AS (
  SELECT city,
         sum(CAST(CAST(avg_pm25 AS DECIMAL(28,10)) * 10000000000 AS HUGEINT)) AS s,
         count(avg_pm25) AS m,
         max(max_value) AS mx,
         count(*) AS days_tracked
  FROM k
  GROUP BY city
)
SELECT city,
       CASE WHEN m > 0 THEN CAST(sign(s) * ((2 * abs(s) + m * 100000000) // (2 * m * 100000000)) AS DOUBLE) / 100 END AS overall_avg_pm25,
       CAST(round(mx, 2) AS DOUBLE) AS overall_max_pm25,
       days_tracked,
       rank() OVER (ORDER BY CASE WHEN m > 0 THEN CAST(s AS DOUBLE) / m END DESC NULLS FIRST) AS pollution_rank
FROM c
