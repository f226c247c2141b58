SELECT file_id,
       CAST(row_number() OVER sharpest AS INTEGER) AS jump_rank,
       filename,
       window_index,
       energy_delta
FROM {energy_change} JOIN source_files USING (file_id)
WHERE energy_delta IS NOT NULL
WINDOW sharpest AS (PARTITION BY file_id ORDER BY abs(energy_delta) DESC, window_index)
QUALIFY jump_rank <= 3
