SELECT * FROM {sample_window_features}
