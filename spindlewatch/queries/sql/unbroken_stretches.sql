WITH numbered AS (
    SELECT *, sample_index - row_number() OVER (PARTITION BY filename ORDER BY sample_index) AS run
    FROM (SELECT DISTINCT filename, sample_index FROM signal_samples)
)
SELECT filename,
       min(sample_index) AS first_sample,
       last_sample,
       count(*) AS n_samples,
       count(*) FILTER (sample_index % 512 = 0 AND sample_index + 2047 <= last_sample) AS n_windows
FROM (SELECT *, max(sample_index) OVER (PARTITION BY filename, run) AS last_sample FROM numbered)
GROUP BY filename, last_sample
