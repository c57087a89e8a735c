SELECT source_batch_id,
       count(*) AS records,
       min(event_timestamp) AS first_event_at,
       max(event_timestamp) AS last_event_at,
       count(DISTINCT event_date) AS event_dates,
       count(*) FILTER (batch_id IS NULL) AS unlabelled_records,
       count(*) FILTER (batch_id != source_batch_id) AS foreign_records
FROM {{ read_bronze }}
GROUP BY source_batch_id
