SELECT batch_id, path, landed_at
FROM bronze_listing JOIN {{ checked_paths }} USING (path)
WHERE error IS NULL
