SELECT load_status,
       count(*) AS n_files,
       CAST(sum(n_windows) AS BIGINT) AS total_windows,
       CAST(sum(n_skipped) AS BIGINT) AS total_skipped
FROM source_files
GROUP BY ALL
ORDER BY ALL
