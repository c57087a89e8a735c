SELECT attempt_id, batch_id, coalesce(status, 'RUNNING') AS status, started_at, finished_at,
       failure_reason
FROM attempt_starts
JOIN {{ checked_paths }} USING (path)
LEFT JOIN {{ first_outcomes }} USING (attempt_id)
WHERE error IS NULL
QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY started_at, path) = 1
