WITH amplitudes AS (SELECT DISTINCT filename AS id, sample_index, amplitude FROM signal_samples)
SELECT id AS filename, * EXCLUDE (id) FROM {_time_features}
