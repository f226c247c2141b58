SELECT *, string_split(path, '/')[-1] AS filename
FROM raw_files
WHERE ends_with(path, '.mat')
