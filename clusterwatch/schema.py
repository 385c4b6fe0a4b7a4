"""Column layout of connection records and the experiment's fixed settings."""

from __future__ import annotations

# The 41 feature columns of a connection record, in file order (positions 0-40
# of a headerless capture line; the label is field 42).
FEATURE_COLUMNS: tuple[str, ...] = (
    "duration", "protocol_type", "service", "flag", "src_bytes", "dst_bytes",
    "land", "wrong_fragment", "urgent", "hot", "num_failed_logins", "logged_in",
    "num_compromised", "root_shell", "su_attempted", "num_root",
    "num_file_creations", "num_shells", "num_access_files", "num_outbound_cmds",
    "is_host_login", "is_guest_login", "count", "srv_count", "serror_rate",
    "srv_serror_rate", "rerror_rate", "srv_rerror_rate", "same_srv_rate",
    "diff_srv_rate", "srv_diff_host_rate", "dst_host_count", "dst_host_srv_count",
    "dst_host_same_srv_rate", "dst_host_diff_srv_rate",
    "dst_host_same_src_port_rate", "dst_host_srv_diff_host_rate",
    "dst_host_serror_rate", "dst_host_srv_serror_rate", "dst_host_rerror_rate",
    "dst_host_srv_rerror_rate",
)

# Categorical columns that never enter the feature vector.
CATEGORICAL_COLUMNS: tuple[str, ...] = ("protocol_type", "service", "flag")

LABEL = "label"

# The 38 numeric features in table order; position i (1-based) is "pos" i.
NUMERIC_FEATURES: tuple[str, ...] = tuple(
    c for c in FEATURE_COLUMNS if c not in CATEGORICAL_COLUMNS
)

# All 42 fields of a capture line: the features, then the label.
LINE_FIELDS: tuple[str, ...] = FEATURE_COLUMNS + (LABEL,)

NORMAL_LABEL = "normal."

# Split of every record by a seeded hash of its id: bucket < 65 trains,
# 65-79 is the eval set and 80-99 the test set.
SPLIT_SEED = 42
TRAIN_BUCKETS = 65
EVAL_BUCKETS = 15
SPLITS = ("train", "eval", "test")
HELD_OUT_SPLITS = ("eval", "test")

# Cluster counts of the k sweep, the iteration cap and the threshold percentile.
K_VALUES: tuple[int, ...] = (2, 3, 4, 5, 6, 7, 8, 9, 10, 20, 30, 40, 50, 100)
MAX_ITERATIONS = 100
THRESHOLD_PERCENTILE = 97.0

# The stored detector the scoring jobs use by default.
DEFAULT_MODEL_ID = 101

# Table names in a data folder.
CONN_RECORDS = "conn_records"
CONN_LINES = "conn_lines"
LIVE_TRAFFIC = "live_traffic"
LIVE_LABELS = "live_labels"
DETECTOR_RANGES = "detector_ranges"
DETECTOR_CENTERS = "detector_centers"
DETECTOR_THRESHOLDS = "detector_thresholds"
LABEL_VOCAB = "label_vocab"
