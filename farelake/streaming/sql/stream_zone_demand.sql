SELECT pickup_zone,
       to_timestamp(half_hour * 1800) AS window_start,
       to_timestamp(half_hour * 1800 + 3600) AS window_end,
       count(*) AS trip_count,
       sum(passenger_count)::BIGINT AS passengers,
       sum(fare_inr) AS revenue
FROM (
    SELECT *, floor(epoch(event_timestamp) / 1800) - unnest([0, 1]) AS half_hour FROM silver_trips
)
GROUP BY pickup_zone, half_hour
