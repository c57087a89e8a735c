WITH trips AS (
    SELECT event_id, pickup_zone, dropoff_zone, vehicle_type, fare_inr
    FROM silver_trips WHERE isfinite(fare_inr)
), usual AS (
    SELECT pickup_zone, dropoff_zone, vehicle_type,
           list_sort(list(fare_inr))[(count(*) + 1) // 2] AS median_fare, count(*) AS route_trips
    FROM trips GROUP BY ALL
)
SELECT t.*, median_fare, route_trips,
       CASE WHEN fare_inr > 2 * median_fare THEN 'high'
            WHEN fare_inr < median_fare / 2 THEN 'low' END
           AS direction
FROM trips t
JOIN usual u
    ON t.pickup_zone = u.pickup_zone AND t.dropoff_zone = u.dropoff_zone
    AND t.vehicle_type IS NOT DISTINCT FROM u.vehicle_type
WHERE route_trips >= 5 AND direction IS NOT NULL
