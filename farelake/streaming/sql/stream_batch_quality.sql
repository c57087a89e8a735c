SELECT batch_id AS source_batch_id, bronze_records, valid_records, invalid_records,
       if(invalid_records = 0, 'SUCCESS', 'SUCCESS_WITH_REJECTIONS') AS status
FROM {{ check_classification }}
WHERE bronze_records > 0
