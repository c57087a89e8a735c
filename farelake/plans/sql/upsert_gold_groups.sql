WITH touched AS (
    SELECT DISTINCT event_date, pickup_zone FROM silver_trips
    WHERE ingestion_timestamp >= TIMESTAMPTZ '2024-02-22 00:00:00+00'
)
SELECT * FROM published_metrics ANTI JOIN touched USING (event_date, pickup_zone)
UNION ALL
SELECT * FROM {{ daily_zone_metrics }} SEMI JOIN touched USING (event_date, pickup_zone)
