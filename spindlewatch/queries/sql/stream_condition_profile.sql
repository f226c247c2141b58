SELECT * FROM {condition_profile}
