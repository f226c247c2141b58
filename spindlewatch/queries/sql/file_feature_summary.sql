SELECT file_id, filename, machine_condition,
       count(window_id) AS n_windows,
       avg(rms) AS avg_rms,
       avg(kurtosis) AS avg_kurtosis,
       max(peak) AS max_peak,
       max(spectral_energy) AS max_spectral_energy,
       first(window_index ORDER BY spectral_energy DESC, window_index)
           FILTER (spectral_energy IS NOT NULL) AS loudest_window
FROM source_files LEFT JOIN signal_windows USING (file_id)
GROUP BY file_id, filename, machine_condition
