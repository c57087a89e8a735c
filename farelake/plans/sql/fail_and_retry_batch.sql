WITH trips AS {{ silver_after_next_batch }}, reconciled AS (
    SELECT 'CheckFailed: ' || nullif(count(*), 0) || ' published groups disagree with Silver' AS why
    FROM {{ metrics_of_trips }}
    WHERE NOT isfinite(total_revenue + avg_distance_km)
)
SELECT run_no,
       batch_id,
       if(run_no = 1, 'FAILED', attempt_status) AS attempt_status,
       if(run_no = 1, 'StorageOutage: the table is unavailable', (SELECT why FROM reconciled))
           AS failure_reason,
       if(run_no = 1, silver_rows - (SELECT count(*) FROM silver_trips), 0) AS appended_rows,
       silver_rows,
       run_no + (SELECT count(*) FROM batch_audit) AS audit_rows,
       run_no + (SELECT count(*) FROM batch_attempts) AS attempt_rows,
       if(run_no = 1, (SELECT count(*) FROM published_metrics), gold_rows) AS published_rows
FROM (SELECT *, unnest([1, 2]) AS run_no FROM {{ next_run_summary }})
