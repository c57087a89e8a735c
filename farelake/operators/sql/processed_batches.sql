SELECT batch_id, 'attempt' AS evidence FROM {{ latest_attempts }}
WHERE status IN ('SUCCESS', 'RUNNING')
UNION ALL
SELECT batch_id, 'audit' FROM {{ audit_only_batches }}
