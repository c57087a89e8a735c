SELECT event_date,
       count(*) AS trip_count,
       count(*) FILTER (copies > 1) AS repeated_rows,
       count(*) FILTER (
           least(distance_km, duration_min, fare_inr) <= 0 OR NOT isfinite(distance_km)
           OR NOT isfinite(fare_inr) OR passenger_count NOT BETWEEN 1 AND 4
       ) AS invalid_rows,
       count(*) FILTER (event_date != timezone('UTC', event_timestamp)::DATE) AS misdated_rows,
       count(*) FILTER (event_timestamp > ingestion_timestamp) AS future_rows,
       count(*) FILTER (
           ('' IN (pickup_zone, dropoff_zone, payment_method, vehicle_type, driver_id, batch_id))
           IS NOT FALSE
       ) AS incomplete_rows
FROM (SELECT *, count(*) OVER (PARTITION BY event_id) AS copies FROM silver_trips)
GROUP BY event_date
