SELECT window_id, file_id, window_index, spectral_energy,
       quantile_cont(spectral_energy, 0.95) OVER (PARTITION BY file_id) AS p95_energy
FROM signal_windows
QUALIFY spectral_energy > p95_energy
