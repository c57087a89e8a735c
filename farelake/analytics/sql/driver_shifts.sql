WITH trips AS (
    SELECT driver_id, event_timestamp AS started_at, greatest(duration_min, 0) AS minutes, fare_inr,
           event_timestamp + to_minutes(minutes) AS ended_at
    FROM silver_trips
    WHERE driver_id IS NOT NULL
), flagged AS (
    SELECT *, started_at <= INTERVAL 60 MINUTE + max(ended_at) OVER (
        PARTITION BY driver_id ORDER BY started_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS continues
    FROM trips
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
        OVER (PARTITION BY driver_id ORDER BY started_at) AS shift
    FROM flagged
)
SELECT driver_id, min(started_at) AS shift_start, max(ended_at) AS shift_end,
       count(*) AS trip_count, sum(minutes)::BIGINT AS driving_minutes, sum(fare_inr) AS revenue
FROM numbered
GROUP BY driver_id, shift
