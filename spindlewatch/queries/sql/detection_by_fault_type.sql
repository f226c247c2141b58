SELECT machine_condition, fault_location, fault_diameter_in,
       count(DISTINCT file_id) AS n_files,
       count(*) AS n_windows,
       count(*) FILTER (y_pred = 1) AS n_flagged,
       avg(y_pred) AS flagged_share,
       avg(score) AS avg_score
FROM {forest_scores} JOIN {_catalog_by_file} USING (file_id)
WHERE y_pred IS NOT NULL
GROUP BY ALL
