WITH days AS (
    SELECT timezone('UTC', processed_at)::DATE AS audit_date, count(*) AS batches,
           sum(bronze_records)::BIGINT AS bronze_records,
           sum(invalid_records)::BIGINT AS invalid_records
    FROM {{ latest_audits }} JOIN {{ check_audits }} USING (batch_id)
    WHERE passed
    GROUP BY audit_date
)
SELECT *,
       invalid_records / nullif(bronze_records, 0) AS reject_rate,
       sum(invalid_records) OVER week / nullif(sum(bronze_records) OVER week, 0) AS prior_rate
FROM days
WINDOW week AS (ORDER BY audit_date
                RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
