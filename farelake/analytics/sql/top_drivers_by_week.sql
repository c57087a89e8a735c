WITH earnings AS (
    SELECT date_trunc('week', event_date)::DATE AS week_start, vehicle_type, driver_id,
           count(*) AS trip_count,
           count(DISTINCT event_date) AS active_days,
           coalesce(
               sum(fare_inr) FILTER (NOT isfinite(fare_inr)),
               round(sum(try_cast(fare_inr::VARCHAR AS DECIMAL(30, 6))), 2)::DOUBLE
           ) AS revenue
    FROM silver_trips
    WHERE driver_id != 'DRV_00000'
    GROUP BY ALL
)
SELECT week_start, vehicle_type,
       (row_number() OVER (PARTITION BY week_start, vehicle_type ORDER BY revenue DESC, driver_id))
           ::INTEGER AS position,
       driver_id, trip_count, active_days, revenue
FROM earnings
QUALIFY position <= 10
