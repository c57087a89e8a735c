SELECT batch_id, path FROM {{ pending_batches }} WHERE queue_position = 1
