SELECT * FROM silver_trips
UNION ALL
SELECT * EXCLUDE (source_batch_id),
       TIMESTAMPTZ '2024-03-01 00:00:00+00',
       timezone('UTC', event_timestamp)::DATE
FROM {{ new_events }}
