SELECT DISTINCT msg_partition, msg_offset, value || '--read' AS value FROM chat_log WHERE topic = 'chat_in'
