SELECT file_id, filename, load_status, n_windows,
       count(window_id) AS stored_windows,
       count(*) FILTER (label <> machine_condition) AS other_label_windows,
       CASE WHEN load_status <> 'loaded' AND stored_windows > 0 THEN 'stale_windows'
            WHEN load_status = 'loaded' AND stored_windows = 0 THEN 'no_windows'
            WHEN stored_windows <> n_windows THEN 'count_differs'
            WHEN stored_windows > 0
                 AND list_sort(list(window_index)) <> range(stored_windows) THEN 'index_gaps'
            ELSE 'ok' END AS finding
FROM source_files LEFT JOIN signal_windows USING (file_id)
GROUP BY file_id, filename, load_status, n_windows
