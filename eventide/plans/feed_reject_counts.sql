WITH b_recs AS (
    SELECT DISTINCT msg_partition, msg_offset, value, msg_time FROM behavior_log
),
b_split AS (
    SELECT *, CASE WHEN value = '' THEN [''] WHEN rtrim(value, '|') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, '|'), '|') END AS f FROM b_recs
),
b_typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(f[2], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS FLOAT) END AS c_clicks,
        CASE WHEN regexp_full_match(f[3], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS FLOAT) END AS c_stay,
        CASE WHEN regexp_full_match(f[4], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS FLOAT) END AS c_vote
    FROM b_split
),
b_parsed AS (
    SELECT msg_partition, msg_offset, value, (msg_time AT TIME ZONE 'UTC') AS msg_time, f[1] AS page_id,
        c_clicks AS clicks, c_stay AS stay_minutes, c_vote AS vote,
        CASE WHEN value IS NULL THEN 'null payload'
             WHEN len(f) < 4 THEN 'fewer than four fields'
             WHEN c_clicks IS NULL THEN 'clicks is not a number'
             WHEN c_stay IS NULL THEN 'stay_minutes is not a number'
             WHEN c_vote IS NULL THEN 'vote is not a number' END AS error
    FROM b_typed
),
b_scored AS (
    SELECT msg_partition, msg_offset, page_id, msg_time,
        0.8::DOUBLE * CAST(clicks AS DOUBLE) + 0.8::DOUBLE * CAST(stay_minutes AS DOUBLE) + CAST(vote AS DOUBLE) AS score
    FROM b_parsed WHERE error IS NULL
),
c_recs AS (
    SELECT DISTINCT msg_partition, msg_offset, value, msg_time FROM click_log
),
c_j AS (
    SELECT *, CASE WHEN json_valid(value) THEN value END AS js FROM c_recs
),
c_t AS (
    SELECT *,
        json_type(js, '$.uid') AS uid_t, json_extract_string(js, '$.uid') AS uid_s,
        json_type(js, '$.click_count') AS cc_t, json_extract_string(js, '$.click_count') AS cc_s,
        json_type(js, '$.event_time') AS et_t, json_extract_string(js, '$.event_time') AS et_s,
        json_extract_string(js, '$.os_type') AS os_s
    FROM c_j
),
c_p AS (
    SELECT *,
        CASE WHEN cc_t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(cc_s AS DOUBLE)
             WHEN cc_t = 'VARCHAR' THEN CASE WHEN regexp_full_match(cc_s, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(cc_s, '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS cc_d,
        CASE WHEN et_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(et_s AS BIGINT)
             WHEN et_t = 'VARCHAR' THEN CASE WHEN regexp_full_match(et_s, '\s*[+-]?\d+\s*') THEN TRY_CAST(regexp_replace(et_s, '^\s+|\s+$', '', 'g') AS BIGINT) END END AS et_ms
    FROM c_t
),
c_parsed AS (
    SELECT msg_partition, msg_offset, value, msg_time,
        CASE WHEN value IS NULL THEN 'null payload'
             WHEN js IS NULL THEN 'not valid JSON'
             WHEN uid_t IS DISTINCT FROM 'VARCHAR' THEN 'uid missing or not a string'
             WHEN cc_t IS NULL OR cc_t = 'NULL' THEN 'click_count missing or null'
             WHEN cc_d IS NULL OR NOT isfinite(cc_d) THEN 'click_count not numeric'
             WHEN TRY_CAST(trunc(cc_d) AS INTEGER) IS NULL THEN 'click_count out of range' END AS error,
        uid_s AS uid,
        CASE WHEN et_ms BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(et_ms) END AS event_time,
        os_s AS os_type,
        TRY_CAST(trunc(cc_d) AS INTEGER) AS click_count
    FROM c_p
),
c_clicks AS (
    SELECT * FROM c_parsed WHERE error IS NULL
),
o_recs AS (
    SELECT DISTINCT msg_partition, msg_offset, value, msg_time FROM order_log WHERE length(value) > 0
),
o_segs AS (
    SELECT msg_partition, msg_offset,
        unnest(string_split(value, '&')) AS seg,
        unnest(range(1, len(string_split(value, '&')) + 1)) AS pos
    FROM o_recs
),
o_pairs AS (
    SELECT msg_partition, msg_offset, pos, string_split(rtrim(seg, '='), '=') AS kv
    FROM o_segs WHERE NOT starts_with(seg, '__')
),
o_attrs AS (
    SELECT msg_partition, msg_offset, kv[1] AS k, arg_max(kv[2], pos) AS v
    FROM o_pairs WHERE len(kv) = 2 GROUP BY msg_partition, msg_offset, kv[1]
),
o_wide AS (
    SELECT r.msg_partition, r.msg_offset, r.value, r.msg_time,
        max(a.v) FILTER (WHERE a.k = 'no') AS "no"
    FROM o_recs r LEFT JOIN o_attrs a ON a.msg_partition = r.msg_partition AND a.msg_offset = r.msg_offset
    GROUP BY r.msg_partition, r.msg_offset, r.value, r.msg_time
),
rejected AS (
    SELECT 'behavior_log' AS feed, msg_partition, msg_offset, date_trunc('hour', msg_time) AS hour, error FROM b_parsed WHERE error IS NOT NULL
    UNION ALL
    SELECT 'click_log', msg_partition, msg_offset, date_trunc('hour', msg_time AT TIME ZONE 'UTC'), error FROM c_parsed WHERE error IS NOT NULL
    UNION ALL
    SELECT 'order_log', msg_partition, msg_offset, date_trunc('hour', msg_time AT TIME ZONE 'UTC'), 'no integer serial number' FROM o_wide
    WHERE (CASE WHEN regexp_full_match("no", '\s*[+-]?\d+\s*') THEN TRY_CAST(regexp_replace("no", '^\s+|\s+$', '', 'g') AS BIGINT) END) IS NULL
)
SELECT feed, error, hour, count(*) AS records FROM (SELECT DISTINCT * FROM rejected) GROUP BY feed, error, hour
