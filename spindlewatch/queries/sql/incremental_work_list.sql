SELECT path,
       filename,
       CASE WHEN file_id IS NULL THEN 'new'
            WHEN load_status = 'loaded' THEN 'skip'
            ELSE 'retry' END AS action,
       file_id
FROM {_recording_files} LEFT JOIN source_files USING (filename)
