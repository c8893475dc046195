-- News of a city above 120 that follows news at or below it; news is recorded later than all counted rows before it.
WITH counted AS (
    SELECT *, max(recorded_at) OVER (
        PARTITION BY city ORDER BY inserted_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS latest
    FROM raw_air_quality
    WHERE city IS NOT NULL AND recorded_at IS NOT NULL AND value <= 500
),
news AS (
    SELECT *, lag(value) OVER (PARTITION BY city ORDER BY inserted_at, id) AS previous_value
    FROM counted
    WHERE latest IS NULL OR recorded_at > latest
)
SELECT id, city, recorded_at, inserted_at, value, previous_value
FROM news
WHERE value > 120 AND (previous_value IS NULL OR previous_value <= 120)
