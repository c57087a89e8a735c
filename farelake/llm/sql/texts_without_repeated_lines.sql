-- Each text without the windows of three lines that occurred earlier in the corpus.
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id,
           line_no AS first_line,
           lead(line_no, 2) OVER onward AS last_line,
           [line, lead(line, 1) OVER onward, lead(line, 2) OVER onward] AS content
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW onward AS (PARTITION BY doc_id ORDER BY line_no)
), repeats AS (
    FROM windows
    WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1
), judged AS (
    SELECT *,
           EXISTS (
               FROM repeats
               WHERE repeats.doc_id = lines.doc_id AND line_no BETWEEN first_line AND last_line
           ) AS removed
    FROM lines
)
SELECT doc_id,
       if(count(line) > 0,
          coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed), ''),
          NULL) AS text,
       count(*) FILTER (removed) AS n_removed_lines
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
