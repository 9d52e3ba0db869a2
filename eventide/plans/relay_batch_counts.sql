WITH batches AS (
    SELECT d, CAST(row_number() OVER (ORDER BY d) - 1 AS INTEGER) AS batch_id
    FROM (SELECT DISTINCT CAST(msg_time AT TIME ZONE 'UTC' AS DATE) AS d FROM chat_log)
),
relayed AS (
    SELECT DISTINCT msg_partition, msg_offset, CAST(msg_time AT TIME ZONE 'UTC' AS DATE) AS d
    FROM chat_log WHERE topic = 'chat_in'
)
SELECT b.batch_id, count(*) AS messages FROM relayed r JOIN batches b ON b.d = r.d GROUP BY b.batch_id
