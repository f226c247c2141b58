SELECT count(*) FILTER (load_status = 'loaded') AS files_loaded,
       (SELECT count(*) FROM signal_windows) AS total_windows
FROM source_files
