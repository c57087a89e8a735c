-- Each page's record: of equal payloads with at least 100 bytes, only the first is stored.
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload FROM pages
), originals AS (
    SELECT *, if(strlen(payload) >= 100, min(page_id) OVER copies, page_id) AS original
    FROM payloads
    WINDOW copies AS (PARTITION BY payload)
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       sha256(payload) AS payload_digest,
       if(original = page_id, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to,
       replace(replace(coalesce(url, 'about:blank'), chr(13), '%0D'), chr(10), '%0A') AS url
FROM originals
