WITH listed AS (
    SELECT batch_id, true AS found FROM {{ eligible_batches }}
), tried AS (
    SELECT batch_id, count(*) AS runs, count(*) FILTER (status = 'FAILED') AS failures
    FROM batch_attempts GROUP BY batch_id
)
SELECT batch_id,
       coalesce(found, false) AS listed,
       CASE
           WHEN batch_id IN (SELECT batch_id FROM {{ stale_attempts }}) THEN 'stale'
           WHEN attempt.status = 'RUNNING' THEN 'running'
           WHEN batch_id IN (SELECT batch_id FROM {{ processed_batches }}) THEN 'done'
           WHEN attempt.status IS NOT NULL OR audit.status IS NOT NULL THEN 'retry'
           ELSE 'new'
       END AS state,
       coalesce(runs, 0) AS attempts,
       coalesce(failures, 0) AS failed_attempts,
       attempt.status AS attempt_status,
       audit.status AS audit_status
FROM listed
FULL JOIN tried USING (batch_id)
FULL JOIN {{ latest_attempts }} attempt USING (batch_id)
FULL JOIN {{ latest_audits }} audit USING (batch_id)
