SELECT file_id,
       min(window_index) AS first_window,
       max(window_index) AS last_window,
       count(*) AS n_windows,
       max(spectral_energy) AS max_energy
FROM (
    SELECT *, window_index - row_number() OVER (PARTITION BY file_id ORDER BY window_index) AS run
    FROM {_high_energy}
)
GROUP BY file_id, run
