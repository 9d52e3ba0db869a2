WITH recs AS (
    SELECT DISTINCT msg_partition, msg_offset, value, msg_time FROM order_log WHERE length(value) > 0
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
    SELECT r.msg_partition, r.msg_offset, r.msg_time,
        max(a.v) FILTER (WHERE a.k = 'orderid') AS id, max(a.v) FILTER (WHERE a.k = 'memberid') AS member,
        max(a.v) FILTER (WHERE a.k = 'paymentstatus') AS status, max(a.v) FILTER (WHERE a.k = 'orderamount') AS amount
    FROM recs r JOIN attrs a ON a.msg_partition = r.msg_partition AND a.msg_offset = r.msg_offset
    GROUP BY r.msg_partition, r.msg_offset, r.msg_time
),
typed AS (
    SELECT msg_partition, msg_offset, msg_time, CASE WHEN regexp_full_match(id, '\s*[+-]?\d+\s*') THEN TRY_CAST(regexp_replace(id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS orderid,
        CASE WHEN regexp_full_match(member, '\s*[+-]?\d+\s*') THEN TRY_CAST(regexp_replace(member, '^\s+|\s+$', '', 'g') AS BIGINT) END AS memberid,
        CASE WHEN regexp_full_match(status, '\s*[+-]?\d+\s*') THEN TRY_CAST(regexp_replace(status, '^\s+|\s+$', '', 'g') AS INTEGER) END AS paymentstatus,
        CASE WHEN regexp_full_match(amount, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS orderamount
    FROM wide
),
current_orders AS (
    SELECT * FROM typed WHERE orderid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT orderid, msg_partition, msg_offset, memberid, paymentstatus, orderamount FROM current_orders
