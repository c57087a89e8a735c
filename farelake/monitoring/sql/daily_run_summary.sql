SELECT * EXCLUDE (seconds),
       seconds[(len(seconds) + 1) // 2] AS median_seconds,
       seconds[(95 * len(seconds) + 99) // 100] AS p95_seconds
FROM (
    SELECT timezone('UTC', started_at)::DATE AS run_date,
           count(*) AS attempts,
           count(DISTINCT batch_id) AS batches,
           count(*) FILTER (status = 'SUCCESS') AS succeeded,
           count(*) FILTER (status = 'FAILED') AS failed,
           count(*) FILTER (status = 'RUNNING') AS running,
           list_sort(
               list((epoch_us(finished_at) - epoch_us(started_at)) / 1e6)
               FILTER (status = 'SUCCESS' AND finished_at >= started_at)
           ) AS seconds
    FROM batch_attempts
    GROUP BY run_date
)
