SELECT DISTINCT update_id, column_name,
       CASE WHEN value IS NULL THEN 'missing' ELSE 'not_allowed' END AS rule,
       value AS bad_value
FROM (SELECT update_id, CAST(COLUMNS(* EXCLUDE (update_id)) AS VARCHAR) FROM ledger_updates)
UNPIVOT INCLUDE NULLS (
    value FOR column_name
    IN (filename, machine_condition, sampling_rate_hz, n_windows, n_skipped, load_status)
)
WHERE value IS NULL
   OR (column_name = 'machine_condition' AND value NOT IN ('normal', 'fault'))
   OR (column_name = 'load_status' AND value NOT IN ('pending', 'loaded', 'failed'))
