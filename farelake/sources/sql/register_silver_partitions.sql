SELECT event_date, count(*) AS trip_count, count(DISTINCT event_id) AS event_count,
       max(ingestion_timestamp) AS last_ingested_at
FROM silver_trips
GROUP BY event_date
