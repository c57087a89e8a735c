-- The Gold metrics of a relation named trips, computed in whole millionths.
WITH amounts AS (
    SELECT event_date, pickup_zone,
           unnest(['fare', 'distance', 'duration']) AS measure,
           unnest([fare_inr, distance_km, duration_min]) AS amount
    FROM trips
), totals AS (
    SELECT event_date, pickup_zone, measure, count(*) AS n, sum(amount) AS inexact,
           (sum(try_cast(amount::VARCHAR AS DECIMAL(30, 6))) * 1000000)::HUGEINT AS millionths
    FROM amounts
    GROUP BY ALL
), rounded AS (
    SELECT *,
           if(isfinite(inexact),
              sign(millionths) * ((abs(millionths) + 5000) // 10000) / 100,
              inexact) AS total,
           if(isfinite(inexact),
              sign(millionths) * ((abs(millionths) + 5000 * n) // (10000 * n)) / 100,
              inexact) AS mean
    FROM totals
)
SELECT event_date,
       pickup_zone,
       max(n) AS trip_count,
       max(total) FILTER (measure = 'fare') AS total_revenue,
       max(mean) FILTER (measure = 'fare') AS avg_fare,
       max(mean) FILTER (measure = 'distance') AS avg_distance_km,
       max(mean) FILTER (measure = 'duration') AS avg_duration_min
FROM rounded
GROUP BY event_date, pickup_zone
