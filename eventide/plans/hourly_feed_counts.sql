WITH recs AS (
    SELECT DISTINCT 'behavior_log' AS feed, CAST(NULL AS VARCHAR) AS topic, msg_partition, msg_offset,
        date_trunc('hour', (msg_time AT TIME ZONE 'UTC')) AS hour, (value IS NULL OR value = '') AS empty FROM behavior_log
    UNION ALL
    SELECT DISTINCT 'click_log' AS feed, CAST(NULL AS VARCHAR) AS topic, msg_partition, msg_offset,
        date_trunc('hour', (msg_time AT TIME ZONE 'UTC')) AS hour, (value IS NULL OR value = '') AS empty FROM click_log
    UNION ALL
    SELECT DISTINCT 'order_log' AS feed, CAST(NULL AS VARCHAR) AS topic, msg_partition, msg_offset,
        date_trunc('hour', (msg_time AT TIME ZONE 'UTC')) AS hour, (value IS NULL OR value = '') AS empty FROM order_log
    UNION ALL
    SELECT DISTINCT 'chat_log' AS feed, topic AS topic, msg_partition, msg_offset,
        date_trunc('hour', (msg_time AT TIME ZONE 'UTC')) AS hour, (value IS NULL OR value = '') AS empty FROM chat_log
)
SELECT feed, hour, count(*) AS records, count(*) FILTER (WHERE empty) AS empty FROM recs GROUP BY feed, hour
