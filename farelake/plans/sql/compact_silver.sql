SELECT * FROM silver_trips
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY ingestion_timestamp, event_timestamp, pickup_zone, dropoff_zone, distance_km,
             duration_min, fare_inr, passenger_count, payment_method NULLS FIRST,
             vehicle_type NULLS FIRST, driver_id NULLS FIRST, batch_id NULLS FIRST, event_date
) = 1
