SELECT field, value, count(*) AS approx_rows, (SELECT count(*) FROM silver_trips) AS total_rows
FROM (
    SELECT unnest(['pickup_zone', 'dropoff_zone', 'driver_id', 'batch_id']) AS field,
           unnest([pickup_zone, dropoff_zone, driver_id, batch_id]) AS value
    FROM silver_trips
)
WHERE value IS NOT NULL
GROUP BY field, value
HAVING 100 * count(*) >= (SELECT count(*) FROM silver_trips)
