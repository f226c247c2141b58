-- The eight features of each row of an enclosing `segments`.
WITH amplitudes AS (
    SELECT struct_pack(filename, window_index) AS id, unnest(segment) AS amplitude FROM segments
), in_time AS (
    SELECT id.*, * EXCLUDE (id, n_samples) FROM {_time_features} WHERE n_samples = 2048
), in_frequency AS (
    SELECT filename, window_index,
           first(freq_hz ORDER BY magnitude DESC, bin_index) AS strongest_hz,
           sum(magnitude ** 2) AS spectral_energy
    FROM {_spectra}
    GROUP BY filename, window_index
)
SELECT filename, window_index, mean, std, rms, peak, crest_factor, kurtosis,
       coalesce(strongest_hz, 0) AS peak_freq, spectral_energy
FROM segments
LEFT JOIN in_time USING (filename, window_index)
LEFT JOIN in_frequency USING (filename, window_index)
