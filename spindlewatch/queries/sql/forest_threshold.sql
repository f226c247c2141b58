SELECT count(score) AS n_scored,
       max(threshold) AS threshold,
       count(*) FILTER (score > threshold) AS n_flagged
FROM {_scored_windows}
WHERE label = 'normal'
