WITH positions AS (
    SELECT filename, sample_index,
           count(*) AS copies,
           bool_and(coalesce(isfinite(amplitude), false)) AS usable,
           sample_index - 1
               - lag(sample_index, 1, -1) OVER (PARTITION BY filename ORDER BY sample_index) AS gap
    FROM signal_samples
    GROUP BY filename, sample_index
), whole AS (
    SELECT filename, count(*) AS n FROM {_sample_segments} GROUP BY filename
)
SELECT filename,
       CAST(sum(copies) AS BIGINT) AS n_rows,
       count(*) AS n_samples,
       count(*) FILTER (NOT usable) AS n_unusable,
       CAST(sum(gap) AS BIGINT) AS n_missing,
       count(*) FILTER (gap > 0) AS n_gaps,
       coalesce(max(n), 0) AS n_windows
FROM positions LEFT JOIN whole USING (filename)
GROUP BY filename
