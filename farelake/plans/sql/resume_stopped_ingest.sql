WITH sizes AS (
    SELECT (SELECT count(*) FROM {{ new_events }}) AS added,
           (SELECT count(*) FROM {{ bronze_to_silver }}) AS silver_rows,
           (SELECT count(DISTINCT event_id) FROM {{ bronze_to_silver }}) AS silver_events,
           (SELECT count(*) FROM quarantine_trips) AS rejects_before,
           (SELECT count(*) FROM {{ replace_quarantine }}) AS rejects_after,
           (SELECT count(*) FROM batch_audit) AS audits_before,
           (SELECT count(*) FROM {{ check_classification }}) AS batches
)
SELECT run_no,
       if(run_no = 1, added, 0) AS appended_rows,
       silver_rows,
       silver_events,
       if(run_no = 1, rejects_before, rejects_after) AS quarantine_rows,
       audits_before + (run_no - 1) * batches AS audit_rows
FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM sizes)
