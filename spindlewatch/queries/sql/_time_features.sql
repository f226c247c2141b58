-- The time-domain features of each `id` in an enclosing `amplitudes`.
SELECT id,
       count(x) AS n_samples,
       avg(x) AS mean,
       stddev_pop(x) AS std,
       sqrt(avg(x * x)) AS rms,
       max(abs(x)) AS peak,
       peak / (rms + 1e-10) AS crest_factor,
       CASE WHEN min(x) < max(x) THEN avg(d ** 4) / avg(d * d) ** 2 - 3 END AS kurtosis
FROM (
    SELECT id, x, x - avg(x) OVER (PARTITION BY id) AS d
    FROM (SELECT id, CASE WHEN isfinite(amplitude) THEN amplitude END AS x FROM amplitudes)
)
GROUP BY id
