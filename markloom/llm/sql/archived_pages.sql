-- What must come back from the archives, stated from the pages alone.
WITH payloads AS (
    SELECT page_id, coalesce(nullif(url, ''), 'about:blank') AS address,
        strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS sha,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(sha, 1 + 10 * (digit // 8), 10))::BIGINT >> (35 - 5 * (digit % 8))) & 31)]
        FOR digit IN range(32)], '') AS payload_digest,
    CASE WHEN page_id IS DISTINCT FROM first_id THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN page_id IS DISTINCT FROM first_id THEN first_id END AS refers_to,
    array_to_string([
        CASE WHEN regexp_matches(piece, '[!-~]') THEN piece ELSE url_encode(piece) END
        FOR piece IN regexp_extract_all(address, '[!-~]+|[^!-~]+')], '') AS url
FROM payloads
