SELECT event_date,
       (timezone('UTC', ingestion_timestamp)::DATE - event_date)::INTEGER AS days_late,
       count(*) AS trip_count,
       sum(fare_inr) AS revenue,
       sum(count(*)) OVER (PARTITION BY event_date ORDER BY days_late)
           / sum(count(*)) OVER (PARTITION BY event_date) AS arrived_share
FROM silver_trips
GROUP BY event_date, days_late
