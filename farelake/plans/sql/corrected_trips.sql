-- The newest waiting version of each event that a compacted Silver lacks or holds differently.
WITH incoming AS (
    SELECT * FROM {{ dedupe_within_batch }}
    QUALIFY source_batch_id = max(source_batch_id) OVER (PARTITION BY event_id)
), changes AS (
    SELECT * FROM incoming ANTI JOIN silver_trips USING (event_id)
    UNION ALL
    SELECT * FROM incoming SEMI JOIN {{ conflicting_replays }} USING (source_batch_id, event_id)
)
SELECT * EXCLUDE (source_batch_id, copies),
       TIMESTAMPTZ '2024-03-01 00:00:00+00' AS ingestion_timestamp,
       timezone('UTC', event_timestamp)::DATE AS event_date
FROM changes
