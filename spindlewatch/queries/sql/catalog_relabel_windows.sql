SELECT window_id, file_id,
       signal_windows.label AS old_label,
       coalesce(machine_condition, signal_windows.label) AS label,
       recording_id IS NOT NULL AS catalogued,
       fault_location,
       fault_diameter_in
FROM signal_windows LEFT JOIN {_catalog_by_file} USING (file_id)
