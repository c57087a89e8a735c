SELECT source_batch_id,
       event_id,
       list_filter([
           if(r.event_timestamp != s.event_timestamp, 'event_timestamp', NULL),
           if(r.pickup_zone != s.pickup_zone, 'pickup_zone', NULL),
           if(r.dropoff_zone != s.dropoff_zone, 'dropoff_zone', NULL),
           if(r.distance_km != s.distance_km, 'distance_km', NULL),
           if(r.duration_min != s.duration_min, 'duration_min', NULL),
           if(r.fare_inr != s.fare_inr, 'fare_inr', NULL),
           if(r.passenger_count != s.passenger_count, 'passenger_count', NULL),
           if(r.payment_method IS DISTINCT FROM s.payment_method, 'payment_method', NULL),
           if(r.vehicle_type IS DISTINCT FROM s.vehicle_type, 'vehicle_type', NULL),
           if(r.driver_id IS DISTINCT FROM s.driver_id, 'driver_id', NULL)
       ], lambda field: field IS NOT NULL) AS changed_fields,
       s.event_date AS stored_date,
       timezone('UTC', r.event_timestamp)::DATE AS replayed_date,
       s.fare_inr AS stored_fare,
       r.fare_inr AS replayed_fare
FROM {{ dedupe_within_batch }} r JOIN {{ compact_silver }} s USING (event_id)
WHERE len(changed_fields) > 0
