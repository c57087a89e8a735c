WITH copies AS (
    SELECT event_date, pickup_zone, count(*) AS n FROM published_metrics GROUP BY ALL
), wrong AS (
    SELECT event_date, pickup_zone FROM {{ reconcile_gold }}
    UNION
    SELECT event_date, pickup_zone FROM copies WHERE n > 1
)
SELECT w.event_date,
       w.pickup_zone,
       CASE WHEN e.trip_count IS NULL THEN 'delete' WHEN n IS NULL THEN 'insert' ELSE 'replace' END
           AS action,
       coalesce(n, 0) AS removed_rows,
       e.* EXCLUDE (event_date, pickup_zone)
FROM wrong w
LEFT JOIN copies c
    ON c.event_date IS NOT DISTINCT FROM w.event_date
    AND c.pickup_zone IS NOT DISTINCT FROM w.pickup_zone
LEFT JOIN {{ daily_zone_metrics }} e
    ON e.event_date = w.event_date AND e.pickup_zone = w.pickup_zone
