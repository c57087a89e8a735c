SELECT batch_id, error IS NULL AS passed, error
FROM (
    SELECT batch_id,
           CASE
               WHEN status IS NULL THEN 'missing_audit'
               WHEN upper(status) NOT IN ('SUCCESS', 'SUCCESS_WITH_REJECTIONS') THEN 'bad_status'
               WHEN least(bronze_records, valid_records, invalid_records, silver_records) < 0
                   THEN 'negative_count'
               WHEN bronze_records != valid_records::HUGEINT + invalid_records THEN 'unbalanced'
               WHEN silver_records > valid_records THEN 'silver_exceeds_valid'
           END AS error
    FROM (SELECT batch_id FROM batch_audit UNION SELECT batch_id FROM batch_attempts)
    LEFT JOIN {{ latest_audits }} USING (batch_id)
)
