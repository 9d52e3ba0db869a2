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
vars AS (
    SELECT msg_partition, msg_offset, CASE WHEN regexp_full_match("a", '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace("a", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS a, CASE WHEN regexp_full_match("b", '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace("b", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS b, CASE WHEN regexp_full_match("c", '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace("c", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS c FROM wide
)
SELECT msg_partition, msg_offset, a > 2 AND b IN (1, 2) AS flag FROM vars
