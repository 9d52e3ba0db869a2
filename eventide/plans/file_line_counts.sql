SELECT file_name, min((file_time AT TIME ZONE 'UTC')) AS file_time, count(*) AS lines FROM text_files GROUP BY file_name
