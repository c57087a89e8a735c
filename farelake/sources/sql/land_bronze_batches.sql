SELECT batch_id AS source_batch_id, * FROM trip_events
WHERE regexp_full_match(batch_id, 'batch_[0-9]{8}_[0-9]{6}')
