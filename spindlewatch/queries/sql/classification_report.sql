WITH diagonal AS (
    SELECT model_name, true_class AS class_name, n_items AS hits,
           sum(n_items) OVER (PARTITION BY model_name, true_class) AS n,
           hits / greatest(sum(n_items) OVER (PARTITION BY model_name, guessed_class), 1) AS p,
           share_of_true AS r
    FROM {confusion_matrix}
    QUALIFY true_class = guessed_class
), classes AS (
    SELECT *, CASE WHEN hits > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f FROM diagonal
), report(model_name, row_kind, class_name, precision_score, recall_score, f1_score, support) AS (
    SELECT model_name, 'class', class_name, p, r, f, n FROM classes
    UNION ALL
    SELECT model_name, 'macro_avg', '', avg(p), avg(r), avg(f), sum(n)
    FROM classes GROUP BY model_name
    UNION ALL
    SELECT model_name, 'weighted_avg', '',
           sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)
    FROM classes GROUP BY model_name
    UNION ALL
    SELECT model_name, 'accuracy', '',
           sum(hits) / sum(n), sum(hits) / sum(n), sum(hits) / sum(n), sum(n)
    FROM classes GROUP BY model_name
)
SELECT * REPLACE (CAST(support AS BIGINT) AS support) FROM report
