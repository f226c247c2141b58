WITH means AS (
    SELECT label, count(*) AS n, avg(COLUMNS(['kurtosis', 'crest_factor', 'spectral_energy']))
    FROM signal_windows
    GROUP BY ALL
)
SELECT label,
       n AS n_windows,
       round(kurtosis, 3) AS avg_kurtosis,
       round(crest_factor, 3) AS avg_crest_factor,
       round(spectral_energy, 1) AS avg_spectral_energy
FROM means
ORDER BY label
