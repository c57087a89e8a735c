-- The outcome that counts for each attempt, with the failure reason it gives.
SELECT attempt_id, status, finished_at,
       if(status = 'FAILED', left(concat(error_type, ': ', error_message), 4000), NULL)
           AS failure_reason
FROM attempt_outcomes
QUALIFY row_number() OVER (
    PARTITION BY attempt_id
    ORDER BY finished_at, status, error_type NULLS FIRST, error_message NULLS FIRST
) = 1
