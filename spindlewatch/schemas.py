"""Column names, allowed values and declared schemas of the tables."""

FEATURES = (
    "mean",
    "std",
    "rms",
    "peak",
    "crest_factor",
    "kurtosis",
    "peak_freq",
    "spectral_energy",
)
FEATURE_FIELDS = ", ".join(f"{name} double" for name in FEATURES)

NORMAL, FAULT = "normal", "fault"
CONDITIONS = (NORMAL, FAULT)
# This label is allowed in modelling datasets but rejected by the store.
UNKNOWN = "unknown"

PENDING = "pending"
LOADED = "loaded"
FAILED = "failed"
STATUSES = (PENDING, LOADED, FAILED)

TRAIN, TEST = "train", "test"

# Ledger error messages for recordings that are readable but produce no windows.
EMPTY_ERROR = "empty or unreadable signal"
TOO_SHORT_ERROR = "too short to segment"

# Per-file columns populated by a load or a status report.
STATUS_COLUMNS = (
    "machine_condition",
    "sampling_rate_hz",
    "n_windows",
    "n_skipped",
    "load_status",
    "load_error",
)
STATUS_FIELDS = (
    "machine_condition string, sampling_rate_hz int, n_windows int, n_skipped int, "
    "load_status string, load_error string"
)

LEDGER_SCHEMA = (
    f"file_id bigint, filename string, {STATUS_FIELDS}, "
    "created_at timestamp_ntz, loaded_at timestamp_ntz"
)
# Defaults for columns omitted from a new ledger entry. Other omitted columns default to null.
LEDGER_DEFAULTS = {
    "sampling_rate_hz": 12000,
    "n_windows": 0,
    "n_skipped": 0,
    "load_status": PENDING,
}

WINDOWS_SCHEMA = (
    f"window_id bigint, file_id bigint, window_index int, {FEATURE_FIELDS}, "
    "label string, created_at timestamp_ntz"
)

# Table constraints. In addition, signal_windows.file_id is a foreign key to the ledger.
REQUIRED_COLUMNS = {
    "source_files": ("file_id", "filename", *STATUS_COLUMNS[:-1], "created_at"),
    "signal_windows": ("window_id", "file_id", "window_index", "label", "created_at"),
}
UNIQUE_KEYS = {
    "source_files": (("file_id",), ("filename",)),
    "signal_windows": (("window_id",), ("file_id", "window_index")),
}
ALLOWED_VALUES = {
    "machine_condition": CONDITIONS,
    "load_status": STATUSES,
    "label": CONDITIONS,
}

FOREST_NODES_SCHEMA = (
    "tree_index int, slot int, feature string, split_value double, n_rows int"
)

TABLE_SCHEMAS = {
    "raw_files": "path string, modified_at timestamp_ntz, content binary",
    "recordings": "filename string, samples array<double>",
    "signal_samples": (
        "filename string, sample_index bigint, amplitude double, sent_at timestamp_ntz"
    ),
    "source_files": LEDGER_SCHEMA,
    "signal_windows": WINDOWS_SCHEMA,
    "restored_files": f"row_id bigint, {LEDGER_SCHEMA}",
    "restored_windows": f"row_id bigint, {WINDOWS_SCHEMA}",
    "ledger_updates": (
        f"update_id bigint, filename string, {STATUS_FIELDS}, reported_at timestamp_ntz"
    ),
    "staged_windows": (
        "row_id bigint, batch_id bigint, filename string, window_index int, "
        f"{FEATURE_FIELDS}, label string"
    ),
    "recording_catalog": (
        "recording_id bigint, filename string, machine_condition string, "
        "fault_location string, fault_diameter_in double, load_hp int"
    ),
    "image_files": "path string, content binary",
    "eval_items": (
        "eval_id bigint, model_name string, true_class string, guessed_class string, "
        "scores array<struct<class_name: string, score: double>>"
    ),
    "forest_nodes": FOREST_NODES_SCHEMA,
    "backbone_weights": "unit_index bigint, bias double, weights array<double>",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
