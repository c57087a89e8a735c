WITH records AS (
    SELECT *, count(*) OVER (PARTITION BY source_batch_id) AS batch_records
    FROM {{ bronze_records }}
)
SELECT source_batch_id, rule, count(*) AS failed_records,
       count(*) FILTER (len(failed_rules) = 1) AS sole_failures,
       count(*) / max(batch_records) AS failed_share
FROM (SELECT *, unnest(failed_rules) AS rule FROM records)
GROUP BY source_batch_id, rule
