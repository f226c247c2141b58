SELECT sampling_rate_hz,
       label,
       CAST(250 * floor(peak_freq / 250) AS BIGINT) AS band_start_hz,
       count(*) AS n_windows,
       count(DISTINCT file_id) AS n_files,
       count(*) / sum(count(*)) OVER (PARTITION BY sampling_rate_hz, label) AS share
FROM signal_windows JOIN source_files USING (file_id)
WHERE peak_freq IS NOT NULL
GROUP BY sampling_rate_hz, label, band_start_hz
