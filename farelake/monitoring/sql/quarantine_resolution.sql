SELECT source_batch_id,
       count(*) AS rejected_rows,
       count(*) FILTER (outcome = 'without_id') AS without_id,
       count(*) FILTER (outcome = 'in_silver') AS in_silver,
       count(*) FILTER (outcome = 'fix_waiting') AS fix_waiting,
       count(*) FILTER (outcome IS NULL) AS unresolved
FROM (
    SELECT source_batch_id,
           CASE
               WHEN event_id IS NULL THEN 'without_id'
               WHEN event_id IN (SELECT event_id FROM silver_trips) THEN 'in_silver'
               WHEN event_id IN (SELECT event_id FROM {{ valid_trips }}) THEN 'fix_waiting'
           END AS outcome
    FROM quarantine_trips
)
GROUP BY source_batch_id
