WITH ledger AS {{ open_attempts }}, closed AS (
    SELECT attempt_id, a.batch_id, o.status, a.started_at, o.finished_at, o.failure_reason
    FROM ledger a JOIN {{ first_outcomes }} o USING (attempt_id)
    WHERE a.status = 'RUNNING'
)
SELECT * FROM ledger ANTI JOIN closed USING (attempt_id)
UNION ALL
SELECT * FROM closed
