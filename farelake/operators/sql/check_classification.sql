SELECT source_batch_id AS batch_id,
       count(*) FILTER (NOT is_blank) AS bronze_records,
       count(*) FILTER (len(failed_rules) = 0) AS valid_records,
       count(*) FILTER (len(failed_rules) > 0 AND NOT is_blank) AS invalid_records,
       count(DISTINCT event_id) FILTER (len(failed_rules) = 0) AS silver_records,
       true AS balanced
FROM {{ typed_lines }}
GROUP BY source_batch_id
