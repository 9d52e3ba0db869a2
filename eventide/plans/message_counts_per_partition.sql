WITH recs AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, value IS NULL AS is_null FROM chat_log
)
SELECT topic, msg_partition, count(*) AS records, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) FILTER (WHERE is_null) AS nulls
FROM recs GROUP BY topic, msg_partition
