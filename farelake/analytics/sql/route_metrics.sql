SELECT pickup_zone, dropoff_zone,
       count(*) AS trip_count,
       sum(fare_inr) AS revenue,
       avg(distance_km) AS avg_distance_km,
       list_sort(list(duration_min))[(count(*) + 1) // 2] AS median_duration_min,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_zone) AS pickup_share,
       row_number() OVER (PARTITION BY pickup_zone ORDER BY count(*) DESC, dropoff_zone)
           AS route_rank
FROM silver_trips
GROUP BY pickup_zone, dropoff_zone
