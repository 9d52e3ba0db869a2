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
)
SELECT r.msg_partition, r.msg_offset,
    coalesce(map_from_entries(list(struct_pack(key := a.k, value := a.v)) FILTER (WHERE a.k IS NOT NULL)), MAP {}::MAP(VARCHAR, VARCHAR)) AS attrs
FROM recs r LEFT JOIN attrs a ON a.msg_partition = r.msg_partition AND a.msg_offset = r.msg_offset
GROUP BY r.msg_partition, r.msg_offset
