SELECT batch_id, attempt_id, status, started_at,
       (epoch_us(TIMESTAMPTZ '2024-03-01 00:00:00+00') - epoch_us(started_at)) // 60000000
           AS age_minutes
FROM {{ latest_attempts }}
WHERE status = 'RUNNING' AND age_minutes > 120
ORDER BY started_at, batch_id
