WITH f AS (
    SELECT file_name, line_no, value, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END AS f FROM point_lines
),
x AS (
    SELECT *, list_transform(f, lambda e: CASE WHEN regexp_full_match(e, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(e, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS x FROM f
),
points AS (
    SELECT file_name, line_no, value, x AS features, x[1] AS x1, x[2] AS x2, x[3] AS x3 FROM x
    WHERE len(x) = 3 AND list_count(x) = 3 AND isfinite(x[1]) AND isfinite(x[2]) AND isfinite(x[3])
),
d AS (
    SELECT *,
        0.0 + (x1 - 0.5) * (x1 - 0.5) + (x2 - 0.5) * (x2 - 0.5) + (x3 - 0.5) * (x3 - 0.5) AS d0,
        0.0 + (x1 - 8.0) * (x1 - 8.0) + (x2 - 8.0) * (x2 - 8.0) + (x3 - 8.0) * (x3 - 8.0) AS d1
    FROM points
),
assigned AS (
    SELECT file_name, line_no, CASE WHEN d1 < d0 THEN 1 ELSE 0 END AS cluster, least(d0, d1) AS distance2 FROM d
)
SELECT file_name, line_no, CAST(cluster AS INTEGER) AS cluster, distance2 FROM assigned
