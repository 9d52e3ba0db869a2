WITH recs AS (
    SELECT DISTINCT msg_partition, msg_offset, value, msg_time FROM behavior_log
),
split AS (
    SELECT *, CASE WHEN value = '' THEN [''] WHEN rtrim(value, '|') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, '|'), '|') END AS f FROM recs
),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(f[2], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS FLOAT) END AS c_clicks,
        CASE WHEN regexp_full_match(f[3], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS FLOAT) END AS c_stay,
        CASE WHEN regexp_full_match(f[4], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS FLOAT) END AS c_vote
    FROM split
),
parsed AS (
    SELECT msg_partition, msg_offset, value, (msg_time AT TIME ZONE 'UTC') AS msg_time, f[1] AS page_id,
        c_clicks AS clicks, c_stay AS stay_minutes, c_vote AS vote,
        CASE WHEN value IS NULL THEN 'null payload'
             WHEN len(f) < 4 THEN 'fewer than four fields'
             WHEN c_clicks IS NULL THEN 'clicks is not a number'
             WHEN c_stay IS NULL THEN 'stay_minutes is not a number'
             WHEN c_vote IS NULL THEN 'vote is not a number' END AS error
    FROM typed
),
scored AS (
    SELECT msg_partition, msg_offset, page_id, msg_time,
        0.8::DOUBLE * CAST(clicks AS DOUBLE) + 0.8::DOUBLE * CAST(stay_minutes AS DOUBLE) + CAST(vote AS DOUBLE) AS score
    FROM parsed WHERE error IS NULL
),
batches AS (
    SELECT d, CAST(row_number() OVER (ORDER BY d) - 1 AS INTEGER) AS batch_id
    FROM (SELECT DISTINCT CAST(msg_time AT TIME ZONE 'UTC' AS DATE) AS d FROM behavior_log)
),
timed AS (
    SELECT s.msg_partition, s.msg_offset, s.page_id, s.score, s.msg_time, b.batch_id
    FROM scored s JOIN batches b ON b.d = CAST(s.msg_time AS DATE)
),
bmax AS (
    SELECT batch_id, max(msg_time) AS mx FROM timed GROUP BY batch_id
),
marks AS (
    SELECT b.batch_id, max(x.mx) FILTER (WHERE x.batch_id < b.batch_id - 1) - INTERVAL 30 MINUTE AS late_mark
    FROM batches b, bmax x GROUP BY b.batch_id
),
kept AS (
    SELECT DISTINCT t.msg_partition, t.msg_offset, t.page_id, t.score, t.msg_time
    FROM timed t JOIN marks m ON m.batch_id = t.batch_id
    WHERE m.late_mark IS NULL OR t.msg_time > m.late_mark
),
final_mark AS (
    SELECT max(mx) - INTERVAL 30 MINUTE AS mark FROM bmax
)
SELECT page_id, time_bucket(INTERVAL 10 MINUTE, msg_time) AS window_start,
    time_bucket(INTERVAL 10 MINUTE, msg_time) + INTERVAL 10 MINUTE AS window_end,
    sum(score) AS popularity, count(*) AS events
FROM kept GROUP BY page_id, time_bucket(INTERVAL 10 MINUTE, msg_time)
HAVING time_bucket(INTERVAL 10 MINUTE, msg_time) + INTERVAL 10 MINUTE <= (SELECT mark FROM final_mark)
