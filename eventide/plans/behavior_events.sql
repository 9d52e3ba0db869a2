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
)
SELECT msg_partition, msg_offset, page_id, clicks, stay_minutes, vote, msg_time FROM parsed WHERE error IS NULL
