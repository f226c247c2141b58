SELECT window_id, file_id, score,
       CAST(label = 'fault' AS INTEGER) AS y_true,
       CAST(score > threshold AS INTEGER) AS y_pred
FROM {_scored_windows}
