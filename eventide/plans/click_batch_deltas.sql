WITH batches AS (
    SELECT d, CAST(row_number() OVER (ORDER BY d) - 1 AS INTEGER) AS batch_id
    FROM (SELECT DISTINCT CAST(msg_time AT TIME ZONE 'UTC' AS DATE) AS d FROM click_log)
),
recs AS (
    SELECT DISTINCT msg_partition, msg_offset, value, CAST(msg_time AT TIME ZONE 'UTC' AS DATE) AS d FROM click_log
),
j AS (
    SELECT *, CASE WHEN json_valid(value) THEN value END AS js FROM recs
),
t AS (
    SELECT *,
        json_type(js, '$.uid') AS uid_t, json_extract_string(js, '$.uid') AS uid_s,
        json_type(js, '$.click_count') AS cc_t, json_extract_string(js, '$.click_count') AS cc_s,
        json_type(js, '$.event_time') AS et_t, json_extract_string(js, '$.event_time') AS et_s,
        json_extract_string(js, '$.os_type') AS os_s
    FROM j
),
p AS (
    SELECT *,
        CASE WHEN cc_t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(cc_s AS DOUBLE)
             WHEN cc_t = 'VARCHAR' THEN CASE WHEN regexp_full_match(cc_s, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(regexp_replace(cc_s, '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS cc_d,
        CASE WHEN et_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(et_s AS BIGINT)
             WHEN et_t = 'VARCHAR' THEN CASE WHEN regexp_full_match(et_s, '\s*[+-]?\d+\s*') THEN TRY_CAST(regexp_replace(et_s, '^\s+|\s+$', '', 'g') AS BIGINT) END END AS et_ms
    FROM t
),
parsed AS (
    SELECT msg_partition, msg_offset, value, d,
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
    FROM p
),
clicks AS (
    SELECT * FROM parsed WHERE error IS NULL
)
SELECT b.batch_id, c.uid, CAST(sum(c.click_count) AS BIGINT) AS clicks
FROM clicks c JOIN batches b ON b.d = c.d GROUP BY b.batch_id, c.uid
