SELECT recording_id, filename, machine_condition, fault_location, fault_diameter_in
FROM recording_catalog
WHERE filename NOT IN (SELECT string_split(path, '/')[-1] FROM raw_files)
