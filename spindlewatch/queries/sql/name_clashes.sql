SELECT filename,
       count(*) AS n_files,
       count(DISTINCT content) AS n_versions,
       min(path) AS first_path,
       max(path) AS last_path
FROM {_recording_files}
GROUP BY filename
HAVING count(*) > 1
