SELECT label, feature,
       count(value) AS n_values,
       quantile_cont(value, 0.05) AS p05,
       quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.95) AS p95,
       quantile_cont(value, 0.99) AS p99
FROM signal_windows UNPIVOT INCLUDE NULLS (
    value FOR feature IN (mean, std, rms, peak, crest_factor, kurtosis, peak_freq, spectral_energy)
)
GROUP BY label, feature
