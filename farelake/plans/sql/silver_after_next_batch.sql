SELECT * FROM silver_trips
UNION ALL BY NAME
SELECT *, timezone('UTC', event_timestamp)::DATE AS event_date
FROM {{ dedupe_within_batch }}
WHERE source_batch_id IN (SELECT batch_id FROM {{ next_batch }})
  AND event_id NOT IN (SELECT event_id FROM silver_trips)
