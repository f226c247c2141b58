WITH ranked AS (
    SELECT eval_id, model_name,
           class_name = true_class AS is_truth,
           row_number() OVER (PARTITION BY eval_id ORDER BY max(score) DESC, class_name) AS place
    FROM (SELECT *, unnest(scores, recursive := true) FROM eval_items)
    WHERE true_class IS NOT NULL AND class_name IS NOT NULL AND NOT isnan(score)
    GROUP BY eval_id, model_name, true_class, class_name
)
SELECT model_name,
       count(DISTINCT eval_id) AS n_items,
       count(*) FILTER (is_truth AND place = 1) / n_items AS top1,
       count(*) FILTER (is_truth AND place <= 5) / n_items AS top5
FROM ranked
GROUP BY model_name
