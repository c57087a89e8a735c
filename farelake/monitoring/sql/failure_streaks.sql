WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY started_at, attempt_id) AS place
    FROM batch_attempts
), failed AS (
    SELECT *, place - row_number() OVER (PARTITION BY batch_id ORDER BY place) AS streak
    FROM numbered WHERE status = 'FAILED'
), streaks AS (
    SELECT batch_id, arg_min(attempt_id, place) AS first_attempt_id,
           min(started_at) AS first_failed_at, count(*) AS failures, max(place) AS last_place
    FROM failed GROUP BY batch_id, streak
), recovered AS (
    SELECT * EXCLUDE (last_place), (
        SELECT finished_at FROM numbered n
        WHERE n.batch_id = s.batch_id AND n.place > s.last_place AND n.status = 'SUCCESS'
        ORDER BY n.place LIMIT 1
    ) AS recovered_at
    FROM streaks s
)
SELECT *, (epoch_us(recovered_at) - epoch_us(first_failed_at)) // 60000000 AS recovery_minutes
FROM recovered
