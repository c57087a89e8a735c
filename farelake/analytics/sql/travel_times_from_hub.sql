WITH RECURSIVE trips AS (
    SELECT * FROM silver_trips WHERE duration_min > 0
), routes AS (
    SELECT pickup_zone, dropoff_zone, list_sort(list(duration_min))[(count(*) + 1) // 2] AS minutes
    FROM trips GROUP BY ALL
), reached (zone, total, legs) USING KEY (zone) AS (
    (SELECT pickup_zone, 0::BIGINT, 0 FROM trips GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    UNION ALL
    (
        SELECT r.dropoff_zone, f.total + r.minutes, f.legs + 1
        FROM reached f
        JOIN routes r ON r.pickup_zone = f.zone
        LEFT JOIN recurring.reached known ON known.zone = r.dropoff_zone
        WHERE known.zone IS NULL OR (f.total + r.minutes, f.legs + 1) < (known.total, known.legs)
        QUALIFY row_number()
            OVER (PARTITION BY r.dropoff_zone ORDER BY f.total + r.minutes, f.legs) = 1
    )
)
SELECT zone, total AS travel_minutes, legs
FROM (SELECT DISTINCT unnest([pickup_zone, dropoff_zone]) AS zone FROM trips)
LEFT JOIN reached USING (zone)
