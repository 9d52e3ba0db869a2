WITH f AS (
    SELECT file_name, line_no, value, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END AS f FROM point_lines
),
x AS (
    SELECT *, list_transform(f, lambda e: CASE WHEN regexp_full_match(e, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(e, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS x FROM f
),
points AS (
    SELECT file_name, line_no, value, x AS features, x[1] AS x1, x[2] AS x2, x[3] AS x3 FROM x
    WHERE len(x) = 3 AND list_count(x) = 3 AND isfinite(x[1]) AND isfinite(x[2]) AND isfinite(x[3])
)
SELECT p.file_name, p.line_no, p.value FROM point_lines p ANTI JOIN points v ON v.file_name = p.file_name AND v.line_no = p.line_no
