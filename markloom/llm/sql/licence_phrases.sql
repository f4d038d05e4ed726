-- Where the words of a base phrase stand in a row.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS position, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT position, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
), phrases AS (
    SELECT position, place, concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward) AS three,
        lead(word, 3) OVER onward AS fourth
    FROM words
    WINDOW onward AS (PARTITION BY position ORDER BY place)
), found AS (
    SELECT position, place, CASE
        WHEN three = 'under the mit' AND fourth = 'license' THEN 'mit'
        WHEN three = 'apache license version' AND fourth = '2' THEN 'apache-2'
        WHEN three = 'cc by nc' THEN 'cc-by-nc' END AS licence
    FROM phrases
    WHERE licence IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT licence, ',' ORDER BY licence), '') AS base_labels
FROM texts LEFT JOIN found USING (position)
GROUP BY position, doc_id, n_words
