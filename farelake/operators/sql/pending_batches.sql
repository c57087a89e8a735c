SELECT batch_id, path, row_number() OVER (ORDER BY batch_id DESC) AS queue_position
FROM {{ eligible_batches }}
WHERE batch_id NOT IN (SELECT batch_id FROM {{ processed_batches }})
