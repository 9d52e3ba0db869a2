WITH recs AS (
    SELECT DISTINCT msg_partition, msg_offset, value FROM order_log WHERE length(value) > 0
),
segs AS (
    SELECT msg_partition, msg_offset,
        unnest(string_split(value, '&')) AS seg,
        unnest(range(1, len(string_split(value, '&')) + 1)) AS pos
    FROM recs
),
pairs AS (
    SELECT msg_partition, msg_offset, pos, string_split(rtrim(seg, '='), '=') AS kv
    FROM segs WHERE NOT starts_with(seg, '__')
),
attrs AS (
    SELECT msg_partition, msg_offset, kv[1] AS k, arg_max(kv[2], pos) AS v
    FROM pairs WHERE len(kv) = 2 GROUP BY msg_partition, msg_offset, kv[1]
),
wide AS (
    SELECT r.msg_partition, r.msg_offset, r.value,
        max(a.v) FILTER (WHERE a.k = 'a') AS "a",
        max(a.v) FILTER (WHERE a.k = 'b') AS "b",
        max(a.v) FILTER (WHERE a.k = 'c') AS "c",
        max(a.v) FILTER (WHERE a.k = 'no') AS "no",
        max(a.v) FILTER (WHERE a.k = 'orderdate') AS "orderdate",
        max(a.v) FILTER (WHERE a.k = 'orderid') AS "orderid",
        max(a.v) FILTER (WHERE a.k = 'memberid') AS "memberid",
        max(a.v) FILTER (WHERE a.k = 'paymentstatus') AS "paymentstatus",
        max(a.v) FILTER (WHERE a.k = 'iamount') AS "iamount",
        max(a.v) FILTER (WHERE a.k = 'orderamount') AS "orderamount",
        max(a.v) FILTER (WHERE a.k = 'ordersrc') AS "ordersrc",
        max(a.v) FILTER (WHERE a.k = 'subjecttype') AS "subjecttype"
    FROM recs r LEFT JOIN attrs a ON a.msg_partition = r.msg_partition AND a.msg_offset = r.msg_offset
    GROUP BY r.msg_partition, r.msg_offset, r.value
),
timed AS (
    SELECT *, "orderdate" AS ftime, CASE WHEN regexp_matches(substr("orderdate", 1, 19), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(substr("orderdate", 1, 19), '%Y-%m-%d %H:%M:%S') END AS order_ts FROM wide
),
summary AS (
    SELECT msg_partition, msg_offset, strftime(order_ts, '%Y%m%d') AS day, strftime(order_ts, '%H:%M') AS hour,
        CASE WHEN regexp_full_match("orderid", '\s*[+-]?\d+\s*') THEN TRY_CAST(regexp_replace("orderid", '^\s+|\s+$', '', 'g') AS BIGINT) END AS orderid, CASE WHEN regexp_full_match("memberid", '\s*[+-]?\d+\s*') THEN TRY_CAST(regexp_replace("memberid", '^\s+|\s+$', '', 'g') AS BIGINT) END AS memberid, "ordersrc" AS platform,
        CASE WHEN regexp_full_match("iamount", '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace("iamount", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS iamount, CASE WHEN regexp_full_match("orderamount", '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace("orderamount", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS orderamount
    FROM timed
)
SELECT day, platform, count(*) AS orders, sum(orderamount) AS amount FROM summary WHERE orderid IS NOT NULL GROUP BY day, platform
