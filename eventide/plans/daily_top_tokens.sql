WITH toks AS (
    SELECT CAST((file_time AT TIME ZONE 'UTC') AS DATE) AS day, unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END) AS word FROM text_files
),
counts AS (
    SELECT day, word, count(*) AS count FROM toks GROUP BY day, word
),
ranked AS (
    SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY count DESC, word ASC) AS INTEGER) AS rank, word, count FROM counts
)
SELECT day, rank, word, count FROM ranked WHERE rank <= 10
