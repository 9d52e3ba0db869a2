WITH records AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, value, CAST(msg_time AT TIME ZONE 'UTC' AS DATE) AS day FROM chat_log
),
messages AS (
    SELECT day, list_filter(list_distinct(string_split(value, ' ')), lambda w: w NOT IN ('', 'message:')) AS words FROM records
),
days AS (
    SELECT day, count(*) AS n FROM messages WHERE len(words) > 0 GROUP BY day
),
counts AS (
    SELECT day, word, count(*) AS count FROM (SELECT day, unnest(words) AS word FROM messages) GROUP BY day, word
),
steps AS (
    SELECT c.day, c.word, c.count, coalesce(p.count, 0) AS previous_count, d.n, b.n AS before
    FROM counts c JOIN days d ON d.day = c.day JOIN days b ON b.day = c.day - 1
    LEFT JOIN counts p ON p.day = c.day - 1 AND p.word = c.word
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY count * before - previous_count * n DESC, word) AS INTEGER) AS rank,
    word, count, previous_count, count / n - previous_count / before AS rise
FROM steps QUALIFY rank <= 10
