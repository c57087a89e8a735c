WITH trips AS (
    SELECT * FROM silver_trips
    UNION ALL BY NAME
    SELECT *, timezone('UTC', event_timestamp)::DATE AS event_date
    FROM {{ dedupe_within_batch }}
    WHERE source_batch_id = 'batch_20240227_030000'
      AND event_id NOT IN (SELECT event_id FROM silver_trips)
)
SELECT * FROM {{ metrics_of_trips }}
