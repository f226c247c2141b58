WITH segments AS MATERIALIZED {segment_recordings}
SELECT * REPLACE (CASE WHEN magnitude < 1e-7 THEN 0 ELSE magnitude END AS magnitude)
FROM {_spectra}
