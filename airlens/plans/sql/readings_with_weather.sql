-- Each air reading with the latest weather of its city in the two hours before it.
WITH newest AS (
    SELECT *
    FROM raw_weather
    WHERE recorded_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, recorded_at ORDER BY id DESC) = 1
)
SELECT
    a.id, a.city, a.recorded_at, a.value,
    w.id AS weather_id, w.recorded_at AS observed_at, w.temperature, w.humidity, w.wind_speed
FROM raw_air_quality AS a
LEFT JOIN newest AS w
    ON w.city = a.city
    AND w.recorded_at BETWEEN a.recorded_at - INTERVAL 2 HOUR AND a.recorded_at
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY w.recorded_at DESC NULLS LAST) = 1
