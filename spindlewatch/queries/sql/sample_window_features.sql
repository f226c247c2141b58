WITH segments AS MATERIALIZED {_sample_segments}
SELECT * FROM {_features}
