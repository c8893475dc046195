-- Errors of the next-day trend forecast, refitted for every past day, beside "tomorrow equals today".
WITH days AS (
    SELECT city, CAST(recorded_at AS DATE) AS day, sum(value)::DOUBLE / count(value) AS pm25
    FROM raw_air_quality
    WHERE city IS NOT NULL AND CAST(recorded_at AS DATE) >= DATE '2026-06-01'
    GROUP BY ALL
    HAVING count(value) > 0 AND max(value) <= 500
),
fits AS (
    SELECT
        t.city, t.day, t.pm25,
        regr_slope(e.pm25, e.day - DATE '2026-06-01') AS slope,
        regr_intercept(e.pm25, e.day - DATE '2026-06-01') AS intercept,
        max_by(e.pm25, e.day) AS naive
    FROM days AS t
    JOIN days AS e ON e.city = t.city AND e.day < t.day
    GROUP BY t.city, t.day, t.pm25
    HAVING count(*) >= 4 AND max(e.day) = t.day - 1
),
errors AS (
    SELECT city, greatest(0, intercept + slope * (day - DATE '2026-06-01')) - pm25 AS error, naive - pm25 AS naive_error
    FROM fits
)
SELECT
    city, count(*) AS forecasts,
    round(avg(abs(error)), 4) AS mae,
    round(sqrt(avg(error * error)), 4) AS rmse,
    round(sqrt(avg(naive_error * naive_error)), 4) AS naive_rmse
FROM errors
GROUP BY city
