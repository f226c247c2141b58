SELECT machine_condition, fault_location, fault_diameter_in, load_hp,
       count(DISTINCT file_id) AS n_files,
       count(*) AS n_windows,
       avg(kurtosis) AS avg_kurtosis,
       avg(crest_factor) AS avg_crest_factor,
       avg(spectral_energy) AS avg_spectral_energy
FROM signal_windows JOIN {_catalog_by_file} USING (file_id)
GROUP BY ALL
