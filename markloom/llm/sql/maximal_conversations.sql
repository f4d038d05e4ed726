-- Compares the turns themselves, without hashes, and renders each conversation in one piece.
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations
    WHERE conv_id IS NOT NULL
), logged AS (
    SELECT conv_id, list({'role': role, 'text': text} ORDER BY turn NULLS LAST, role, sha256(text)) AS turns
    FROM turns
    GROUP BY conv_id
), beginnings AS (
    SELECT unnest([turns[1:length] FOR length IN range(1, len(turns))]) AS turns FROM logged
)
SELECT min(conv_id) AS conv_id, len(turns) AS n_turns, count(*) AS n_copies,
    array_to_string([
        '<|im_start|>' || turn.role || chr(10) || turn.text || '<|im_end|>' || chr(10) FOR turn IN turns], '') AS text
FROM logged ANTI JOIN beginnings USING (turns)
GROUP BY turns
