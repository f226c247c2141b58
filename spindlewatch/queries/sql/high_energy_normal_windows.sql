SELECT window_id, filename, window_index, spectral_energy
FROM {_high_energy} JOIN source_files USING (file_id)
ORDER BY spectral_energy DESC, window_id
LIMIT 20
