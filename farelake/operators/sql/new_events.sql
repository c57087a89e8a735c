SELECT * EXCLUDE (copies)
FROM {{ dedupe_within_batch }}
WHERE event_id NOT IN (SELECT event_id FROM silver_trips)
QUALIFY source_batch_id = min(source_batch_id) OVER (PARTITION BY event_id)
