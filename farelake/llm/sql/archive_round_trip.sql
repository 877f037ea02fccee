WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM (SELECT page_id, html FROM pages)
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INTEGER + 1]
           FOR i IN range(1, 160, 5)
       ], '') AS payload_digest,
       if(page_id IS NOT DISTINCT FROM first_id, 'response', 'revisit') AS record_type,
       if(page_id IS NOT DISTINCT FROM first_id, NULL, first_id) AS refers_to
FROM payloads
