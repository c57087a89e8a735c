WITH spans AS (
    SELECT *, (
        SELECT min(later.started_at) FROM batch_attempts later
        WHERE later.batch_id = a.batch_id AND later.started_at > a.started_at
    ) AS next_start
    FROM batch_attempts a
), counted AS (
    SELECT *, (
        SELECT count(*) FROM batch_audit u
        WHERE u.batch_id = s.batch_id AND u.processed_at >= s.started_at
          AND coalesce(u.processed_at <= s.finished_at, u.processed_at < s.next_start, true)
    ) AS audit_rows
    FROM spans s
)
SELECT attempt_id, batch_id, started_at, audit_rows,
       CASE
           WHEN status = 'SUCCESS' AND audit_rows = 0 THEN 'success_without_audit'
           WHEN status = 'FAILED' AND audit_rows > 0 THEN 'failed_after_ingest'
           WHEN status = 'RUNNING' AND audit_rows > 0 THEN 'running_after_ingest'
       END AS finding
FROM counted
WHERE finding IS NOT NULL
