WITH pending AS {{ pending_batches }}, winners AS (
    SELECT * FROM {{ dedupe_within_batch }}
    WHERE source_batch_id IN (SELECT batch_id FROM pending)
      AND event_id NOT IN (SELECT event_id FROM silver_trips)
    QUALIFY source_batch_id = max(source_batch_id) OVER (PARTITION BY event_id)
), added AS (
    SELECT source_batch_id AS batch_id, count(*) AS trips, sum(fare_inr) AS fares
    FROM winners GROUP BY source_batch_id
)
SELECT batch_id,
       if(c.invalid_records > 0, 'SUCCESS_WITH_REJECTIONS', 'SUCCESS') AS audit_status,
       coalesce(c.bronze_records, 0) AS bronze_records,
       coalesce(c.valid_records, 0) AS valid_records,
       coalesce(c.invalid_records, 0) AS invalid_records,
       coalesce(c.silver_records, 0) AS silver_records,
       coalesce(trips, 0) AS new_records,
       coalesce(fares, 0) AS new_revenue
FROM pending
LEFT JOIN {{ check_classification }} c USING (batch_id)
LEFT JOIN added USING (batch_id)
