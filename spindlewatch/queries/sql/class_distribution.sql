SELECT label, n_windows FROM {condition_profile} ORDER BY n_windows DESC, label
