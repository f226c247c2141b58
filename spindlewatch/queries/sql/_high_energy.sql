SELECT *
FROM signal_windows
WHERE label = 'normal'
QUALIFY spectral_energy > quantile_cont(spectral_energy, 0.95) OVER ()
