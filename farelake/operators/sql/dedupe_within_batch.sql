SELECT *, count(*) OVER (PARTITION BY source_batch_id, event_id) AS copies
FROM {{ valid_trips }}
QUALIFY row_number() OVER (
    PARTITION BY source_batch_id, event_id
    ORDER BY event_timestamp, pickup_zone, dropoff_zone, distance_km, duration_min, fare_inr,
             passenger_count, payment_method NULLS FIRST, vehicle_type NULLS FIRST,
             driver_id NULLS FIRST, batch_id NULLS FIRST
) = 1
