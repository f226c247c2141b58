SELECT later.file_id,
       later.window_index,
       later.spectral_energy,
       later.spectral_energy - earlier.spectral_energy AS energy_delta
FROM signal_windows AS later
ASOF LEFT JOIN signal_windows AS earlier
    ON later.file_id = earlier.file_id AND later.window_index > earlier.window_index
ORDER BY later.file_id, later.window_index
