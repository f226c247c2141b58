SELECT file_id, recording_catalog.* FROM source_files JOIN recording_catalog USING (filename)
