SELECT filename, window_index, list(amplitude ORDER BY sample_index) AS segment
FROM (
    SELECT *, sample_index // 512 - unnest([0, 1, 2, 3]) AS window_index
    FROM (SELECT DISTINCT filename, sample_index, amplitude FROM signal_samples)
)
GROUP BY filename, window_index
HAVING count(*) = 2048
