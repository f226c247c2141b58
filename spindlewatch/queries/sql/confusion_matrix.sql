WITH items AS (
    SELECT DISTINCT eval_id, model_name, true_class, guessed_class
    FROM eval_items
    WHERE true_class IS NOT NULL AND guessed_class IS NOT NULL
), classes AS (
    SELECT DISTINCT model_name, unnest([true_class, guessed_class]) FROM items
)
SELECT model_name, true_class, guessed_class,
       count(eval_id) AS n_items,
       count(eval_id) / greatest(sum(count(eval_id)) OVER (PARTITION BY model_name, true_class), 1)
           AS share_of_true
FROM classes AS truths(model_name, true_class)
JOIN classes AS guesses(model_name, guessed_class) USING (model_name)
LEFT JOIN items USING (model_name, true_class, guessed_class)
GROUP BY model_name, true_class, guessed_class
