SELECT source_batch_id, event_id, event_timestamp, pickup_zone, dropoff_zone,
       distance_km, duration_min, fare_inr, passenger_count,
       len(failed_rules) = 0 AS is_valid, failed_rules
FROM {{ bronze_records }}
