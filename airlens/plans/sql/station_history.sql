-- Per city and station: rows and the first and last recorded and inserted times.
SELECT city, location_id, count(*) AS rows,
       min(recorded_at) AS first_recorded, max(recorded_at) AS last_recorded,
       min(inserted_at) AS first_inserted, max(inserted_at) AS last_inserted
FROM raw_air_quality
GROUP BY city, location_id
