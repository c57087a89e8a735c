WITH added AS (SELECT source_batch_id, count(*) AS n FROM {{ new_events }} GROUP BY ALL)
SELECT batch_id, bronze_records, valid_records, invalid_records, silver_records,
       coalesce(n, 0) AS new_records,
       if(invalid_records = 0, 'SUCCESS', 'SUCCESS_WITH_REJECTIONS') AS status,
       TIMESTAMPTZ '2024-03-01 00:00:00+00' AS processed_at
FROM {{ check_classification }} LEFT JOIN added ON source_batch_id = batch_id
