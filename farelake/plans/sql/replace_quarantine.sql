SELECT * FROM quarantine_trips
WHERE source_batch_id NOT IN (SELECT source_batch_id FROM {{ typed_lines }})
UNION ALL
SELECT * EXCLUDE (failed_rules),
       TIMESTAMPTZ '2024-03-01 00:00:00+00',
       timezone('UTC', event_timestamp)::DATE
FROM {{ invalid_trips }}
