SELECT path, line_no, event_id,
       CASE
           WHEN is_blank THEN 'blank'
           WHEN len(failed_rules) > 0 THEN 'rejected'
           WHEN row_number() OVER (
               PARTITION BY len(failed_rules), source_batch_id, event_id
               ORDER BY event_timestamp, pickup_zone, dropoff_zone, distance_km, duration_min,
                        fare_inr, passenger_count, payment_method NULLS FIRST,
                        vehicle_type NULLS FIRST, driver_id NULLS FIRST, batch_id NULLS FIRST,
                        path, line_no
           ) > 1 THEN 'repeat_in_batch'
           WHEN event_id IN (SELECT event_id FROM silver_trips) THEN 'in_silver'
           WHEN source_batch_id
                > min(source_batch_id) OVER (PARTITION BY len(failed_rules), event_id)
               THEN 'in_earlier_batch'
           ELSE 'new'
       END AS fate
FROM {{ typed_lines }}
