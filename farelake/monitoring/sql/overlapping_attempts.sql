WITH spans AS (
    SELECT attempt_id, batch_id, started_at,
           coalesce(finished_at, started_at + INTERVAL 120 MINUTE) AS ended_at
    FROM batch_attempts
    WHERE ended_at > started_at
)
SELECT a.*, count(*) AS rival_attempts
FROM spans a
JOIN spans b
    ON a.batch_id = b.batch_id AND a.attempt_id != b.attempt_id
    AND a.started_at < b.ended_at AND b.started_at < a.ended_at
GROUP BY ALL
