SELECT CASE load_error WHEN 'empty or unreadable signal' THEN 'empty'
                       WHEN 'too short to segment' THEN 'too_short'
                       ELSE 'other' END AS reason,
       machine_condition,
       count(*) AS n_files,
       count(loaded_at) AS n_loaded_before,
       count(DISTINCT load_error) AS n_messages,
       min(created_at) AS oldest_created_at
FROM source_files
WHERE load_status = 'failed'
GROUP BY ALL
