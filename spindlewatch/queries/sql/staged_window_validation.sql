WITH checked AS (
    SELECT row_id, batch_id, filename, window_index,
           filename IS NULL AS missing_filename,
           window_index IS NULL AS missing_index,
           label IS NULL AS missing_label,
           label NOT IN ('normal', 'fault') AS bad_label,
           count(filename || window_index)
               OVER (PARTITION BY batch_id, filename, window_index) > 1 AS repeated_key,
           filename IS NOT NULL AND file_id IS NULL AS unknown_file
    FROM staged_windows LEFT JOIN source_files USING (filename)
)
SELECT row_id, rule, batch_id, filename, window_index
FROM checked UNPIVOT (
    broken FOR rule
    IN (missing_filename, missing_index, missing_label, bad_label, repeated_key, unknown_file)
)
WHERE broken
