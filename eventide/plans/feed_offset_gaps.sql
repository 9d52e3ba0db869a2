WITH received AS (
    SELECT DISTINCT 'behavior_log' AS feed, CAST(NULL AS VARCHAR) AS topic, msg_partition, msg_offset FROM behavior_log
    UNION ALL SELECT DISTINCT 'click_log', NULL, msg_partition, msg_offset FROM click_log
    UNION ALL SELECT DISTINCT 'order_log', NULL, msg_partition, msg_offset FROM order_log
    UNION ALL SELECT DISTINCT 'chat_log', topic, msg_partition, msg_offset FROM chat_log
),
following AS (
    SELECT *, lead(msg_offset) OVER (PARTITION BY feed, topic, msg_partition ORDER BY msg_offset) AS next FROM received
)
SELECT feed, topic, msg_partition, msg_offset + 1 AS first_missing, next - 1 AS last_missing, next - msg_offset - 1 AS missing
FROM following WHERE next > msg_offset + 1
