WITH trips AS (
    SELECT *, timezone('UTC', event_timestamp)::DATE AS event_date
    FROM {{ dedupe_within_batch }}
    QUALIFY source_batch_id = min(source_batch_id) OVER (PARTITION BY event_id)
)
SELECT * FROM {{ metrics_of_trips }}
