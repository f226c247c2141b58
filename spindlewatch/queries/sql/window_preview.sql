SELECT filename, window_index,
       mean, std, rms, peak, crest_factor, kurtosis, peak_freq, spectral_energy, label
FROM signal_windows JOIN source_files USING (file_id)
ORDER BY filename, window_index
LIMIT 5
