WITH scored AS MATERIALIZED (
    SELECT label, score FROM {_scored_windows} WHERE score IS NOT NULL
), settings AS (
    SELECT unnest([1, 2, 5, 10, 20]) AS contamination_pct,
           unnest(quantile_cont(score, [0.99, 0.98, 0.95, 0.9, 0.8])) AS threshold
    FROM scored
    WHERE label = 'normal'
)
SELECT contamination_pct, threshold,
       count(*) FILTER (label = 'fault' AND flagged) AS true_positives,
       count(*) FILTER (label = 'fault' AND NOT flagged) AS false_negatives,
       count(*) FILTER (label = 'normal' AND flagged) AS false_positives,
       count(*) FILTER (label = 'normal' AND NOT flagged) AS true_negatives
FROM (SELECT *, (score > threshold) IS TRUE AS flagged FROM settings LEFT JOIN scored ON true)
GROUP BY ALL
