SELECT batch_id,
       CASE
           WHEN status IS NULL THEN 'no_audit'
           WHEN coalesce(rejects, 0) != invalid_records THEN 'rejects_differ'
           WHEN coalesce(trips, 0) > silver_records THEN 'silver_surplus'
       END AS problem,
       silver_records,
       coalesce(trips, 0) AS stored_trips,
       invalid_records,
       coalesce(rejects, 0) AS stored_rejects
FROM {{ latest_audits }}
FULL JOIN (SELECT batch_id, count(*) AS trips FROM silver_trips GROUP BY 1) USING (batch_id)
FULL JOIN (
    SELECT source_batch_id AS batch_id, count(*) AS rejects FROM quarantine_trips GROUP BY 1
) USING (batch_id)
WHERE batch_id IS NOT NULL AND problem IS NOT NULL
