WITH recs AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, value FROM chat_log WHERE value IS NOT NULL
),
toks AS (
    SELECT topic, unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM recs
)
SELECT topic, word, count(*) AS count FROM toks WHERE word <> 'message:' GROUP BY topic, word
