-- Tenths of a percent are counted in whole numbers, so that halves go up exactly.
WITH per_file AS (
    SELECT file_id, count(nullif(label = 'fault', false)) AS faults, count(*) AS total
    FROM signal_windows
    GROUP BY file_id
)
SELECT filename,
       machine_condition,
       faults AS fault_windows,
       total AS total_windows,
       ((2000 * faults + total) // (2 * total)) / 10 AS fault_pct
FROM per_file JOIN source_files USING (file_id)
WHERE faults > 0
ORDER BY fault_pct DESC, filename
