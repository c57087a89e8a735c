WITH events AS (
    SELECT *, (driver_id, pickup_zone, dropoff_zone, distance_km, fare_inr) AS trip
    FROM {{ compact_silver }}
    WHERE driver_id IS NOT NULL
), linked AS (
    SELECT *, epoch_us(event_timestamp) - epoch_us(
        lag(event_timestamp) OVER (PARTITION BY trip ORDER BY event_timestamp, event_id)
    ) <= 60000000 AS follows
    FROM events
), chained AS (
    SELECT *, count(*) FILTER (follows IS NOT TRUE)
        OVER (PARTITION BY trip ORDER BY event_timestamp, event_id) AS chain
    FROM linked
)
SELECT event_id,
       first(event_id) OVER (PARTITION BY trip, chain ORDER BY event_timestamp, event_id)
           AS original_event_id,
       count(*) OVER (PARTITION BY trip, chain) AS group_size,
       event_date,
       fare_inr
FROM chained
QUALIFY event_id != original_event_id
