SELECT regexp_replace(split_part(coalesce(failure_reason, ''), chr(10), 1), '[0-9]+', '#', 'g')
           AS pattern,
       count(*) AS failures,
       count(DISTINCT batch_id) AS batches,
       count(*) FILTER (attempt_id IN (SELECT attempt_id FROM {{ latest_attempts }}))
           AS blocked_batches,
       min(started_at) AS first_seen_at,
       max(started_at) AS last_seen_at
FROM batch_attempts
WHERE status = 'FAILED'
GROUP BY pattern
