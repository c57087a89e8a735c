SELECT path,
       regexp_replace(string_split(path, '/')[-1], '\.jsonl$', '') AS source_batch_id,
       sum(strlen(raw_line) + 1)::BIGINT AS size_bytes
FROM bronze_lines
GROUP BY path
