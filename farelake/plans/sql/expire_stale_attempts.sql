SELECT attempt.attempt_id,
       attempt.batch_id,
       if(stale.attempt_id IS NULL, attempt.status, 'FAILED') AS status,
       attempt.started_at,
       if(stale.attempt_id IS NULL, finished_at, TIMESTAMPTZ '2024-03-01 00:00:00+00')
           AS finished_at,
       coalesce('StaleAttempt: no outcome after ' || age_minutes || ' minutes', failure_reason)
           AS failure_reason
FROM batch_attempts AS attempt
LEFT JOIN {{ stale_attempts }} AS stale ON stale.attempt_id = attempt.attempt_id
