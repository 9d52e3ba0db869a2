WITH tokens AS (
    SELECT file_name, unnest(string_split(value, ',')) AS word FROM text_files
),
counts AS (
    SELECT file_name, word, count(*) AS count FROM tokens WHERE word <> '' GROUP BY file_name, word
),
spread AS (
    SELECT word, count(*) AS files FROM counts GROUP BY word
),
scored AS (
    SELECT c.file_name, c.word, c.count, s.files,
        round(c.count * ln((SELECT count(DISTINCT file_name) FROM text_files) / s.files), 6) AS score
    FROM counts c JOIN spread s ON s.word = c.word
    WHERE s.files < (SELECT count(DISTINCT file_name) FROM text_files)
)
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS INTEGER) AS rank,
    word, count, files, score
FROM scored QUALIFY rank <= 10
