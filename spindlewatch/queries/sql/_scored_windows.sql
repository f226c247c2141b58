WITH RECURSIVE points AS (
    SELECT window_id, feature, value
    FROM signal_windows UNPIVOT (
        value FOR feature
        IN (mean, std, rms, peak, crest_factor, kurtosis, peak_freq, spectral_energy)
    )
    QUALIFY count(*) OVER (PARTITION BY window_id) = 8
), walks AS (
    SELECT window_id, tree_index, slot, 0 AS steps
    FROM (SELECT DISTINCT window_id FROM points), forest_nodes
    WHERE slot = 1
    UNION ALL
    SELECT window_id, tree_index, 2 * slot + CAST(value > split_value AS INTEGER), steps + 1
    FROM walks JOIN forest_nodes USING (tree_index, slot) JOIN points USING (window_id, feature)
), nodes AS (
    SELECT *, CASE WHEN n_rows <= 2 THEN n_rows - 1
                   ELSE 2 * (ln(n_rows - 1) + 0.5772156649) - 2 * (n_rows - 1) / n_rows END AS rest
    FROM forest_nodes
), scores AS (
    SELECT window_id,
           pow(2, -avg(steps + rest ORDER BY tree_index) / (SELECT max(rest) FROM nodes)) AS score
    FROM walks JOIN nodes USING (tree_index, slot)
    WHERE feature IS NULL OR split_value IS NULL
    GROUP BY window_id
)
SELECT window_id, file_id, label, score,
       quantile_cont(score, 0.95) FILTER (label = 'normal') OVER () AS threshold
FROM signal_windows LEFT JOIN scores USING (window_id)
