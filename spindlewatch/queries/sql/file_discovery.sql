SELECT path,
       coalesce(array_to_string(string_split(path, '/')[:-2], '/'), '') AS folder,
       filename,
       left(filename, -4) AS stem,
       octet_length(content) AS n_bytes,
       modified_at
FROM {_recording_files}
