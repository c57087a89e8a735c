WITH done AS (
    SELECT batch_id, min(finished_at) FILTER (status = 'SUCCESS') AS done_at
    FROM batch_attempts GROUP BY batch_id
    UNION ALL
    SELECT batch_id, min(processed_at)
    FROM batch_audit ANTI JOIN batch_attempts USING (batch_id)
    WHERE upper(status) IN ('SUCCESS', 'SUCCESS_WITH_REJECTIONS')
    GROUP BY batch_id
), batches AS (
    SELECT timezone('UTC', landed_at)::DATE AS landed_on,
           timezone('UTC', if(done_at < landed_at, landed_at, done_at))::DATE AS cleared_on
    FROM {{ eligible_batches }} LEFT JOIN done USING (batch_id)
), days AS (
    SELECT unnest(generate_series(
        min(landed_on), max(greatest(landed_on, cleared_on)), INTERVAL 1 DAY
    ))::DATE AS backlog_date
    FROM batches
)
SELECT backlog_date,
       count(*) FILTER (landed_on = backlog_date) AS landed,
       count(*) FILTER (cleared_on = backlog_date) AS cleared,
       count(*) FILTER (coalesce(cleared_on > backlog_date, true)) AS backlog
FROM days JOIN batches ON landed_on <= backlog_date
GROUP BY backlog_date
