WITH segments AS MATERIALIZED {segment_recordings}
SELECT * FROM {_features}
