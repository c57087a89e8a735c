SELECT *, count(*) OVER (PARTITION BY batch_id) AS audit_rows
FROM batch_audit
QUALIFY row_number() OVER (
    PARTITION BY batch_id
    ORDER BY processed_at DESC, status DESC, bronze_records DESC, valid_records DESC,
             invalid_records DESC, silver_records DESC
) = 1
