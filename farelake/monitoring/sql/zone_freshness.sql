SELECT pickup_zone,
       max(event_timestamp) AS last_event_at,
       max(ingestion_timestamp) AS last_ingested_at,
       (epoch_us(TIMESTAMPTZ '2024-03-01 00:00:00+00') - epoch_us(last_ingested_at)) // 60000000
           AS age_minutes,
       (SELECT max(p.event_date) FROM published_metrics p WHERE p.pickup_zone = s.pickup_zone)
           AS last_published_date,
       count(DISTINCT event_date) FILTER (NOT EXISTS (
           SELECT 1 FROM published_metrics p
           WHERE p.pickup_zone = s.pickup_zone AND p.event_date = s.event_date
       )) AS unpublished_days
FROM silver_trips s
GROUP BY pickup_zone
