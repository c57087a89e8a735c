WITH loads AS (
    SELECT DISTINCT event_date, pickup_zone,
           timezone('UTC', ingestion_timestamp)::DATE AS valid_from
    FROM silver_trips
)
SELECT event_date,
       pickup_zone,
       (row_number() OVER versions)::INTEGER AS version,
       valid_from,
       lead(valid_from) OVER versions AS valid_to,
       count(*) AS trip_count,
       coalesce(
           sum(fare_inr) FILTER (NOT isfinite(fare_inr)),
           round(sum(try_cast(fare_inr::VARCHAR AS DECIMAL(30, 6))), 2)::DOUBLE
       ) AS total_revenue
FROM loads JOIN silver_trips USING (event_date, pickup_zone)
WHERE timezone('UTC', ingestion_timestamp)::DATE <= valid_from
GROUP BY event_date, pickup_zone, valid_from
WINDOW versions AS (PARTITION BY event_date, pickup_zone ORDER BY valid_from)
