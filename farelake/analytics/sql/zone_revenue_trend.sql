WITH days AS (
    SELECT pickup_zone,
           unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
               AS event_date
    FROM silver_trips
    GROUP BY pickup_zone
), series AS (
    SELECT pickup_zone, event_date,
           count(event_id) AS trip_count, coalesce(sum(fare_inr), 0) AS revenue
    FROM days LEFT JOIN silver_trips USING (pickup_zone, event_date)
    GROUP BY ALL
)
SELECT a.*,
       sum(b.revenue) FILTER (a.event_date - b.event_date < 7) AS revenue_7d,
       sum(b.revenue) FILTER (b.event_date >= date_trunc('month', a.event_date))
           AS revenue_month_to_date,
       max(b.trip_count) FILTER (a.event_date - b.event_date = 7) AS trips_week_before
FROM series a JOIN series b ON a.pickup_zone = b.pickup_zone AND b.event_date <= a.event_date
GROUP BY ALL
