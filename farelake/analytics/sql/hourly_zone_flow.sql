WITH movements AS (
    SELECT pickup_zone AS zone, timezone('UTC', event_timestamp) AS moment, true AS leaves,
           passenger_count
    FROM silver_trips
    UNION ALL
    SELECT dropoff_zone, timezone('UTC', event_timestamp) + to_minutes(duration_min), false, 0
    FROM silver_trips
)
SELECT zone, isodow(moment)::INTEGER AS weekday, hour(moment)::INTEGER AS hour_of_day,
       count(*) FILTER (leaves) AS departures,
       count(*) FILTER (NOT leaves) AS arrivals,
       sum(passenger_count)::BIGINT AS passengers,
       arrivals - departures AS net_inflow
FROM movements
GROUP BY zone, weekday, hour_of_day
