-- Per city and station: rows, distinct (value, time) readings, most repeats, last time.
WITH r AS (
  SELECT city, location_id, value, recorded_at, count(*) AS n
  FROM raw_air_quality
  GROUP BY city, location_id, value, recorded_at
)
SELECT city, location_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_readings,
       max(n) AS max_repeats, max(recorded_at) AS last_recorded
FROM r
GROUP BY city, location_id
