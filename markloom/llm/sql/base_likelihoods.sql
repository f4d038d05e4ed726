-- Each text's probability under add-one token counts. The empty word stands for the end of a text.
-- DuckDB has no crc32, so the connection must supply it.
WITH texts AS (
    SELECT row_number() OVER () AS position, doc_id, coalesce(crc32(doc_id::VARCHAR) % 7 = 2, false) AS held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM documents
), tokens AS MATERIALIZED (
    SELECT position, doc_id, held_out, unnest(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM texts
), counts AS MATERIALIZED (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY position, doc_id, held_out
