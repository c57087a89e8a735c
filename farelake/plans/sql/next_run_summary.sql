-- What process_next_batch returns, but for its random attempt ID.
WITH trips AS {{ silver_after_next_batch }}, totals AS (
    SELECT sum(trip_count)::BIGINT AS silver_rows,
           count(*) AS gold_rows,
           round(coalesce(sum(total_revenue), 0), 2) AS revenue,
           bool_and(isfinite(total_revenue + avg_distance_km)) AND revenue >= 0 AS passed
    FROM {{ metrics_of_trips }}
)
SELECT batch_id,
       (SELECT if(passed, 'SUCCESS', 'FAILED') FROM totals) AS attempt_status,
       audit_status, bronze_records, valid_records, invalid_records, silver_records,
       (SELECT silver_rows FROM totals) AS silver_rows,
       (SELECT gold_rows FROM totals) AS gold_rows,
       (SELECT revenue FROM totals) AS total_revenue
FROM {{ drain_pending_batches }}
ORDER BY batch_id DESC
LIMIT 1
