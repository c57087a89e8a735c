WITH trips AS (
    SELECT pickup_zone, timezone('UTC', event_timestamp) AS started_at,
           started_at + to_minutes(duration_min) AS ended_at
    FROM silver_trips
    WHERE duration_min > 0
), trip_days AS (
    SELECT *, unnest(range(date_trunc('day', started_at), ended_at, INTERVAL 1 DAY)) AS midnight
    FROM trips
), candidates AS (
    SELECT DISTINCT pickup_zone, midnight, greatest(started_at, midnight) AS moment FROM trip_days
)
SELECT pickup_zone, midnight::DATE AS service_date, count(*) AS peak_trips,
       timezone('UTC', moment) AS peak_at
FROM candidates JOIN trip_days USING (pickup_zone, midnight)
WHERE started_at <= moment AND moment < ended_at
GROUP BY pickup_zone, midnight, moment
QUALIFY row_number() OVER (PARTITION BY pickup_zone, midnight ORDER BY count(*) DESC, moment) = 1
