SELECT * FROM batch_attempts
UNION ALL
SELECT attempt_id, batch_id, 'RUNNING', started_at, NULL, NULL
FROM attempt_starts JOIN {{ checked_paths }} USING (path)
WHERE error IS NULL AND attempt_id NOT IN (SELECT attempt_id FROM batch_attempts)
QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY started_at, path) = 1
