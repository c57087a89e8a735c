SELECT event_date,
       pickup_zone,
       CASE
           WHEN e.trip_count IS NULL THEN 'unexpected'
           WHEN a.trip_count IS NULL THEN 'missing'
           WHEN (
               e.trip_count = a.trip_count
               AND round(abs(e.total_revenue - a.total_revenue), 6) <= 0.01
               AND round(abs(e.avg_fare - a.avg_fare), 6) <= 0.01
               AND round(abs(e.avg_distance_km - a.avg_distance_km), 6) <= 0.01
               AND round(abs(e.avg_duration_min - a.avg_duration_min), 6) <= 0.01
           ) IS NOT TRUE THEN 'different'
       END AS problem,
       e.trip_count AS expected_trip_count, a.trip_count AS actual_trip_count,
       e.total_revenue AS expected_revenue, a.total_revenue AS actual_revenue,
       e.avg_fare AS expected_avg_fare, a.avg_fare AS actual_avg_fare,
       e.avg_distance_km AS expected_avg_distance_km, a.avg_distance_km AS actual_avg_distance_km,
       e.avg_duration_min AS expected_avg_duration_min,
       a.avg_duration_min AS actual_avg_duration_min
FROM {{ daily_zone_metrics }} e
FULL JOIN published_metrics a USING (event_date, pickup_zone)
WHERE problem IS NOT NULL
