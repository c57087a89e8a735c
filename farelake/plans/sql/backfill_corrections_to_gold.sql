WITH stored AS {{ compact_silver }}, changes AS {{ corrected_trips }}, trips AS (
    SELECT * FROM stored ANTI JOIN changes USING (event_id)
    UNION ALL
    SELECT * FROM changes
), touched AS (
    SELECT event_date, pickup_zone FROM changes
    UNION
    SELECT event_date, pickup_zone FROM stored SEMI JOIN changes USING (event_id)
)
SELECT metrics.*, touched.event_date IS NOT NULL AS restated
FROM {{ metrics_of_trips }} metrics LEFT JOIN touched USING (event_date, pickup_zone)
