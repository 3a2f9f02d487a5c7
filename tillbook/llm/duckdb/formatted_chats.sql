WITH messages AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
), rendered AS (
    SELECT *, '<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10) AS message,
        row_number() OVER in_order AS place, sum(length(message)) OVER in_order AS ends_at
    FROM messages WINDOW in_order AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, md5(text))
), dialogues AS (
    SELECT conv_id, list([role, text] ORDER BY place) AS dialogue FROM rendered GROUP BY conv_id
), maximal AS (
    SELECT min(conv_id) AS conv_id, len(dialogue) AS turns, count(*) AS copies
    FROM dialogues own
    WHERE NOT EXISTS (
        SELECT 1 FROM dialogues longer
        WHERE len(longer.dialogue) > len(own.dialogue) AND longer.dialogue[:len(own.dialogue)] = own.dialogue
    )
    GROUP BY dialogue
)
SELECT conv_id, turns, copies, (place - 1) // 1024 AS part, string_agg(message, '' ORDER BY place) AS text,
    coalesce(
        list({'start': (ends_at - length(text || '<|im_end|>') - 1)::INTEGER, 'end': ends_at::INTEGER} ORDER BY place)
            FILTER (role = 'assistant'),
        []
    ) AS trained_spans
FROM maximal JOIN rendered USING (conv_id)
GROUP BY conv_id, turns, copies, part
