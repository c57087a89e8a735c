SELECT * FROM batch_attempts
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY started_at DESC, attempt_id DESC) = 1
