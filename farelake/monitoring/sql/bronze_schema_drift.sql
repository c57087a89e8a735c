WITH pairs AS (
    SELECT source_batch_id, pair.key AS field, pair.type AS kind
    FROM {{ typed_lines }} AS line, json_each(line.object) AS pair
    QUALIFY row_number() OVER (PARTITION BY line.path, line_no, pair.key ORDER BY pair.id DESC) = 1
)
SELECT field,
       CASE
           WHEN kind = 'VARCHAR' THEN 'string'
           WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
           ELSE 'number'
       END AS json_type,
       field IN (
           'event_id', 'event_timestamp', 'pickup_zone', 'dropoff_zone', 'distance_km',
           'duration_min', 'fare_inr', 'passenger_count', 'payment_method', 'vehicle_type',
           'driver_id', 'batch_id'
       ) AS declared,
       count(*) AS records,
       count(DISTINCT source_batch_id) AS batches,
       min(source_batch_id) AS first_batch,
       max(source_batch_id) AS last_batch
FROM pairs
GROUP BY ALL
