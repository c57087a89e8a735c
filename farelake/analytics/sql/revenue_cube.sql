SELECT grouping(month_start, pickup_zone, payment_method, vehicle_type)::INTEGER AS rolled_up,
       month_start, pickup_zone, payment_method, vehicle_type,
       count(*) AS trip_count, sum(fare_inr) AS revenue, avg(fare_inr) AS avg_fare
FROM (SELECT *, date_trunc('month', event_date)::DATE AS month_start FROM silver_trips)
GROUP BY CUBE (month_start, pickup_zone, payment_method, vehicle_type)
HAVING count(*) > 0
