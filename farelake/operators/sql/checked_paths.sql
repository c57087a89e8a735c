-- The batch ID or the first naming fault of every path in the listing or among the requested runs.
WITH named AS (
    SELECT path, substr(path, length('lake/bronze/trips/') + 1) AS name
    FROM (SELECT path FROM bronze_listing UNION SELECT path FROM attempt_starts)
), judged AS (
    SELECT *,
           CASE
               WHEN NOT starts_with(path, 'lake/bronze/trips/') THEN 'wrong_prefix'
               WHEN name = '' OR contains(name, '/') OR contains(name, '\') THEN 'not_direct_child'
               WHEN NOT ends_with(name, '.jsonl') THEN 'not_jsonl'
               WHEN NOT starts_with(name, 'batch_') THEN 'not_batch'
               WHEN NOT regexp_full_match(name, 'batch_[0-9]{8}_[0-9]{6}\.jsonl')
                   THEN 'bad_stamp_format'
               WHEN name[7:10] = '0000'
                   OR strftime(try_strptime(name[7:21], '%Y%m%d_%H%M%S'), '%Y%m%d_%H%M%S')
                       IS DISTINCT FROM name[7:21]
                   THEN 'bad_stamp_value'
           END AS error
    FROM named
)
SELECT path, if(error IS NULL, name[1:21], NULL) AS batch_id, error FROM judged
