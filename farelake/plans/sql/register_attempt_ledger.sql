WITH stages AS (
    SELECT 'initial' AS stage, * FROM batch_attempts
    UNION ALL
    SELECT 'opened', * FROM {{ open_attempts }}
    UNION ALL
    SELECT 'finalized', * FROM {{ finalize_attempts }}
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY stage, batch_id ORDER BY started_at DESC, attempt_id DESC
    ) AS recency
    FROM stages
)
SELECT stage,
       status,
       count(*) AS attempts,
       count(failure_reason) AS with_reason,
       max(finished_at) AS last_finished_at,
       count(*) FILTER (recency = 1) AS current_batches
FROM ranked
GROUP BY stage, status
