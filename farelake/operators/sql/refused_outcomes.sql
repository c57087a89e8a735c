SELECT o.attempt_id, o.status, o.finished_at,
       CASE
           WHEN a.status IS NULL THEN 'unknown_attempt'
           WHEN a.status != 'RUNNING' THEN 'not_running'
           WHEN row_number() OVER (PARTITION BY o.attempt_id ORDER BY o.finished_at, o.status) > 1
               THEN 'second_outcome'
       END AS reason
FROM attempt_outcomes o
LEFT JOIN {{ open_attempts }} a USING (attempt_id)
QUALIFY reason IS NOT NULL
