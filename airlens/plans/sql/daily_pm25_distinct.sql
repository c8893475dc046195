-- Daily figures over distinct readings beside the raw row count.
WITH r AS (
  SELECT city, location_id, value, recorded_at, count(*) AS n
  FROM raw_air_quality
  GROUP BY city, location_id, value, recorded_at
)
SELECT city,
       CAST(recorded_at AS DATE) AS reading_date,
       count(*) AS distinct_readings,
       CASE WHEN count(value) > 0 THEN CAST(sum(value) AS DOUBLE) / count(value) END AS avg_pm25_distinct,
       CAST(sum(n) AS BIGINT) AS num_rows
FROM r
GROUP BY city, CAST(recorded_at AS DATE)
